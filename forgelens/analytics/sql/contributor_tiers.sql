WITH counts AS (
    SELECT project_id, CAST(year(author_date) AS INTEGER) AS year, author_uuid, count(*) AS commits
    FROM $human_commits WHERE project_id IS NOT NULL AND author_date IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, sum(commits) OVER (PARTITION BY project_id, year) AS total,
           sum(commits) OVER (PARTITION BY project_id, year ORDER BY commits DESC, author_uuid)
               - commits AS ahead
    FROM counts
), tiers AS (
    SELECT project_id, year, author_uuid, commits,
           CASE WHEN ahead < 0.80 * total THEN 'core' WHEN ahead < 0.95 * total THEN 'regular'
                ELSE 'casual' END AS tier
    FROM shares
)
SELECT t.*, earlier.tier AS previous_tier
FROM tiers t
LEFT JOIN tiers earlier ON earlier.project_id = t.project_id
    AND earlier.author_uuid = t.author_uuid AND earlier.year = t.year - 1
