WITH uploads AS (
    SELECT issue_id, min(changed_on) AS first_upload
    FROM review_changes
    WHERE (field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED'))
      AND changed_on IS NOT NULL AND issue_id IN (SELECT id FROM issues)
    GROUP BY issue_id
), responses AS (
    SELECT * FROM $code_review_votes
    WHERE voter IS DISTINCT FROM submitter
      AND voter NOT IN (SELECT uuid FROM uidentities WHERE is_bot = 1)
)
SELECT u.issue_id, u.first_upload, r.changed_on AS responded_on, r.voter AS responder,
       date_sub('second', u.first_upload, r.changed_on) AS wait_seconds
FROM uploads u
LEFT JOIN responses r ON r.issue_id = u.issue_id AND r.changed_on >= u.first_upload
QUALIFY row_number() OVER (PARTITION BY u.issue_id ORDER BY r.changed_on, r.id) = 1
