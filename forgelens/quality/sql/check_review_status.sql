WITH last_turns AS (
    SELECT issue_id, new_value
    FROM review_changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED', 'RESTORED')
      AND changed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY changed_on DESC, id DESC) = 1
), last_events AS (
    SELECT issue_id, max(changed_on) AS last_event FROM review_changes GROUP BY issue_id
)
SELECT i.id AS issue_id, tracker_id, status,
       if(new_value IN ('MERGED', 'ABANDONED'), new_value, 'OPEN') AS expected, last_event
FROM issues i
JOIN last_events e ON e.issue_id = i.id AND last_event IS NOT NULL
LEFT JOIN last_turns t ON t.issue_id = i.id
WHERE (status = expected OR (status IN ('NEW', 'DRAFT') AND expected = 'OPEN')) IS NOT TRUE
