WITH dated AS (
    SELECT *, CAST(date_trunc('month', author_date) AS DATE) AS month,
           min(month) OVER (PARTITION BY project_id, author_uuid) AS debut
    FROM $commit_table WHERE project_id IS NOT NULL AND author_date IS NOT NULL
)
SELECT project_id, month, count(*) AS commits, count(*) FILTER (WHERE bot = 1) AS bot_commits,
       count(DISTINCT author_uuid) AS authors,
       count(DISTINCT org_id) FILTER (WHERE org_id != 0) AS organizations,
       count(DISTINCT author_uuid) FILTER (WHERE month = debut) AS new_authors,
       CAST(sum(coalesce(added, 0)) AS BIGINT) AS added,
       CAST(sum(coalesce(removed, 0)) AS BIGINT) AS removed,
       CAST(sum(count(*)) OVER (PARTITION BY project_id ORDER BY month) AS BIGINT)
           AS commits_to_date
FROM dated
GROUP BY project_id, month
