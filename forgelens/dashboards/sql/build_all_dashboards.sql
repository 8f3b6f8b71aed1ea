WITH own_commits AS (
    SELECT r.community, c.*
    FROM $commit_candidates c JOIN repositories r ON r.id = c.repo_id
    WHERE c.affiliated
    QUALIFY row_number() OVER (PARTITION BY r.community, c.hash ORDER BY c.id) = 1
), own_issues AS (
    SELECT t.community, i.* FROM issues i JOIN trackers t ON t.id = i.tracker_id
), history AS (
    SELECT issue_id,
           count(*) FILTER (WHERE opens) > 0 AS was_opened,
           max(changed_on) FILTER (WHERE opens) AS opened,
           max(changed_on) FILTER (WHERE closes) AS last_closing,
           count(*) FILTER (WHERE old_value != '') > 0 AS has_patchsets
    FROM (
        SELECT *,
               field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED'
                                    AND try_cast(old_value AS DOUBLE) = 1) AS opens,
               field = 'status' AND new_value IN ('MERGED', 'ABANDONED') AS closes
        FROM review_changes)
    GROUP BY issue_id
), crawled AS (
    SELECT community, max(retrieved_on) AS retrieved_on FROM trackers GROUP BY community
), own_reviews AS (
    SELECT i.*, p.uuid, h.opened, h.has_patchsets,
           if(h.was_opened, coalesce(h.last_closing, crawled.retrieved_on), NULL) AS closed
    FROM own_issues i
    JOIN crawled ON crawled.community = i.community
    JOIN people_uidentities p ON p.people_id = i.submitted_by AND p.family = 'scr'
    LEFT JOIN history h ON h.issue_id = i.id
    QUALIFY row_number() OVER (PARTITION BY i.community, i.issue ORDER BY i.id) = 1
), own_events AS (
    SELECT i.community, c.id, i.issue, p.uuid, c.changed_on
    FROM review_changes c
    JOIN own_issues i ON i.id = c.issue_id
    JOIN people_uidentities p ON p.people_id = c.changed_by AND p.family = 'scr'
    JOIN uidentities u ON u.uuid = p.uuid
    JOIN own_reviews r ON r.community = i.community AND r.issue = i.issue
    WHERE c.field != 'Upload' AND r.has_patchsets
      AND c.old_value IS NOT NULL AND c.new_value IS NOT NULL AND c.changed_on IS NOT NULL
      AND u.name IS NOT NULL AND u.is_bot IS NOT NULL
      AND r.opened IS NOT NULL AND r.closed IS NOT NULL
      AND r.branch IS NOT NULL AND r.project IS NOT NULL AND r.status IS NOT NULL
)
SELECT community AS dashboard, lower(community) || '-scm' AS target, 'commit' AS doc_type, id,
       hash AS label, author_uuid AS uuid, utc_commit AS doc_date
FROM own_commits
UNION ALL
SELECT community, lower(community) || '-scm', 'repo', id, name, NULL, NULL FROM repositories
UNION ALL
SELECT community, lower(community) || '-scr', 'review', id, issue, uuid, closed FROM own_reviews
UNION ALL
SELECT community, lower(community) || '-scr', 'event', id, issue, uuid, changed_on FROM own_events
