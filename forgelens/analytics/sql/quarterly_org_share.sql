WITH totals AS (
    SELECT CAST(date_trunc('quarter', author_date) AS DATE) AS quarter, org_name,
           count(*) AS commits, count(DISTINCT author_uuid) AS authors
    FROM $human_commits WHERE author_date IS NOT NULL GROUP BY ALL
)
SELECT t.*, t.commits / sum(t.commits) OVER (PARTITION BY t.quarter) AS share,
       rank() OVER (PARTITION BY t.quarter ORDER BY t.commits DESC) AS place,
       t.commits - coalesce(earlier.commits, 0) AS commits_change
FROM totals t
LEFT JOIN totals earlier
    ON earlier.org_name = t.org_name AND earlier.quarter + INTERVAL 3 MONTH = t.quarter
