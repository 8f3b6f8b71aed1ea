WITH numbered AS (
    SELECT id, issue_id, try_cast(old_value AS INTEGER) AS patchset
    FROM review_changes WHERE regexp_full_match(old_value, '[0-9]{1,9}')
), finals AS (
    SELECT issue_id, max(patchset) AS final_patchset FROM numbered GROUP BY issue_id
), standing AS (
    SELECT v.*
    FROM $code_review_votes v
    JOIN numbered n ON n.id = v.id
    JOIN finals f ON f.issue_id = v.issue_id AND f.final_patchset = n.patchset
    WHERE v.changed_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v.issue_id, v.voter ORDER BY v.changed_on DESC, v.id DESC) = 1
)
SELECT i.id AS issue_id, f.final_patchset,
       count(*) FILTER (WHERE new_value = '2' AND voter IS DISTINCT FROM submitter) AS approvers,
       CASE WHEN bool_or(new_value = '-2') THEN 'vetoed' WHEN approvers > 0 THEN 'approved'
            WHEN bool_or(new_value = '2' AND voter = submitter) THEN 'self_approved'
            ELSE 'unapproved' END AS verdict
FROM issues i
LEFT JOIN finals f ON f.issue_id = i.id
LEFT JOIN standing s ON s.issue_id = i.id
WHERE i.status = 'MERGED'
GROUP BY i.id, f.final_patchset
