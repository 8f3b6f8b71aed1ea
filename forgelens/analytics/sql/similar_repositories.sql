WITH teams AS (
    SELECT *, count(*) OVER (PARTITION BY repository_id) AS size
    FROM (SELECT DISTINCT repository_id, uuid FROM $authored_log WHERE repository_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.repository_id AS repo_a, b.repository_id AS repo_b, count(*) AS shared_authors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM teams a JOIN teams b ON a.uuid = b.uuid AND a.repository_id < b.repository_id
GROUP BY a.repository_id, b.repository_id, a.size, b.size
HAVING similarity >= 0.4
