WITH votes AS (
    SELECT DISTINCT * EXCLUDE (id) FROM $code_review_votes
    WHERE new_value IN ('-2', '-1', '1', '2') AND changed_on IS NOT NULL AND voter != submitter
), placed AS (
    SELECT *,
           (SELECT coalesce(min(organization_id), 0) FROM enrollments WHERE uuid = voter
               AND (start_date IS NULL OR (start_date < changed_on AND changed_on < end_date)))
               AS reviewer_org_id,
           (SELECT coalesce(min(organization_id), 0) FROM enrollments WHERE uuid = submitter
               AND (start_date IS NULL OR (start_date < changed_on AND changed_on < end_date)))
               AS submitter_org_id
    FROM votes
)
SELECT reviewer_org_id, submitter_org_id, count(*) AS votes,
       count(*) FILTER (WHERE new_value IN ('1', '2')) AS positive_votes,
       count(DISTINCT issue_id) AS reviews, count(DISTINCT voter) AS reviewers
FROM placed
GROUP BY ALL
