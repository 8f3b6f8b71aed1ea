WITH touches AS (
    SELECT s.repository_id, a.file_id, a.type, s.commit_date,
           CAST(date_trunc('quarter', s.commit_date) AS DATE) AS touched,
           if(u.is_bot = 1, NULL, p.uuid) AS author
    FROM actions a
    JOIN branches b ON b.id = a.branch_id AND b.name = 'master'
    JOIN scmlog s ON s.id = a.commit_id
    LEFT JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
    LEFT JOIN uidentities u ON u.uuid = p.uuid
    WHERE a.file_id IS NOT NULL AND s.repository_id IS NOT NULL AND s.commit_date IS NOT NULL
), quarters AS (
    SELECT CAST(unnest(generate_series(min(touched), max(touched), INTERVAL 3 MONTH)) AS DATE)
               AS quarter
    FROM touches
), active AS (
    SELECT DISTINCT quarter, author, author AS keeper
    FROM quarters JOIN touches ON touched BETWEEN quarter - INTERVAL 9 MONTH AND quarter
), states AS (
    SELECT repository_id, quarter, file_id,
           max(commit_date) IS DISTINCT FROM max(commit_date) FILTER (WHERE type = 'D') AS present,
           count(DISTINCT author) AS authors, count(DISTINCT keeper) AS keepers
    FROM quarters JOIN touches ON touched <= quarter LEFT JOIN active USING (quarter, author)
    GROUP BY ALL
)
SELECT repository_id, quarter, count(*) FILTER (WHERE present) AS files,
       count(*) FILTER (WHERE present AND authors = 0) AS unattributed_files,
       count(*) FILTER (WHERE present AND authors > 0 AND keepers = 0) AS orphaned_files,
       count(*) FILTER (WHERE present AND keepers = 1) AS single_keeper_files
FROM states
GROUP BY ALL
