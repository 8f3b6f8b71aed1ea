WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (SELECT DISTINCT file_id, commit_id FROM actions
          WHERE file_id IS NOT NULL AND commit_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.file_id AS file_a, b.file_id AS file_b, a.size AS commits_a, b.size AS commits_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS coupling
FROM history a JOIN history b ON a.commit_id = b.commit_id AND a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, a.size, b.size
HAVING shared >= 5 AND coupling >= 0.5
