WITH steps AS (
    SELECT *, lag(org_id) OVER (PARTITION BY author_uuid ORDER BY utc_commit, id) AS from_org_id
    FROM $human_commits WHERE utc_commit IS NOT NULL AND org_id != 0
)
SELECT from_org_id, org_id AS to_org_id, count(*) AS moves, count(DISTINCT author_uuid) AS persons,
       min(utc_commit) AS first_move, max(utc_commit) AS last_move
FROM steps WHERE from_org_id != org_id
GROUP BY ALL
