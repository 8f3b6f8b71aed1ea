WITH active AS (
    SELECT DISTINCT r.community, s.uuid, CAST(s.commit_date AS DATE) AS day
    FROM $authored_log s JOIN repositories r ON r.id = s.repository_id
    WHERE s.commit_date IS NOT NULL
), calendar AS (
    SELECT community,
           CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM active GROUP BY community
)
SELECT c.community, c.day,
       count(DISTINCT a.uuid) FILTER (WHERE a.day = c.day) AS authors_today,
       count(DISTINCT a.uuid) AS authors_90d
FROM calendar c
LEFT JOIN active a ON a.community = c.community AND a.day BETWEEN c.day - 89 AND c.day
GROUP BY c.community, c.day
