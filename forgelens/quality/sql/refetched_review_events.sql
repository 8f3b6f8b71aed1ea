SELECT tracker_id, CAST(date_trunc('month', changed_on) AS DATE) AS month,
       count(DISTINCT (issue_id, field, old_value, new_value, changed_by, changed_on)) AS events,
       count(*) - events AS copies
FROM review_changes JOIN issues ON issues.id = issue_id
WHERE review_changes.id IN (SELECT id FROM $review_event_table)
GROUP BY tracker_id, month
