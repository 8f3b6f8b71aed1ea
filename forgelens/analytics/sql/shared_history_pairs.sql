WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY repository_id) AS size
    FROM (SELECT DISTINCT repository_id, rev FROM scmlog
          WHERE repository_id IS NOT NULL AND rev IS NOT NULL)
)
SELECT a.repository_id AS repo_a, b.repository_id AS repo_b, count(*) AS shared,
       a.size AS commits_a, b.size AS commits_b, count(*) / least(a.size, b.size) AS containment
FROM history a JOIN history b ON a.rev = b.rev AND a.repository_id < b.repository_id
GROUP BY a.repository_id, b.repository_id, a.size, b.size
