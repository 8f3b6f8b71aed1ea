WITH opening AS (
    SELECT issue_id, max(changed_on) AS opened
    FROM review_changes
    WHERE field = 'Upload'
       OR (field = 'status' AND new_value = 'UPLOADED' AND try_cast(old_value AS DOUBLE) = 1)
    GROUP BY issue_id
), closing AS (
    SELECT issue_id, max(changed_on) AS closed
    FROM review_changes
    WHERE field = 'status' AND new_value IN ('MERGED', 'ABANDONED')
    GROUP BY issue_id
), span AS (
    SELECT issue_id, opened, coalesce(closed, (SELECT max(retrieved_on) FROM trackers)) AS closed
    FROM opening LEFT JOIN closing USING (issue_id)
), patches AS (
    SELECT issue_id, count(DISTINCT old_value) AS patchsets
    FROM review_changes
    WHERE old_value != ''
    GROUP BY issue_id
)
SELECT i.id, i.issue AS review, i.summary, i.submitted_by AS submitter, i.status, p.uuid,
       i.branch, i.url, i.change_id AS githash, i.project, span.opened, span.closed,
       date_sub('second', span.opened, span.closed) // 86400 AS timeopen,
       patches.patchsets, u.name, u.is_bot AS bot, 'Dashboard' AS dashboard
FROM issues i
JOIN trackers t ON t.id = i.tracker_id
JOIN people_uidentities p ON p.people_id = i.submitted_by AND p.family = 'scr'
LEFT JOIN uidentities u ON u.uuid = p.uuid
LEFT JOIN span ON span.issue_id = i.id
LEFT JOIN patches ON patches.issue_id = i.id
QUALIFY row_number() OVER (PARTITION BY i.issue ORDER BY i.id) = 1
