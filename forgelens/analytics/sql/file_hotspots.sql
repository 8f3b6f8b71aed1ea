WITH touches AS (
    SELECT s.repository_id, a.file_id, s.rev, p.uuid
    FROM actions a
    JOIN scmlog s ON s.id = a.commit_id
    LEFT JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
    WHERE a.file_id IS NOT NULL AND s.rev IS NOT NULL AND s.repository_id IS NOT NULL
), files AS (
    SELECT repository_id, file_id, count(DISTINCT rev) AS commits, count(DISTINCT uuid) AS authors
    FROM touches GROUP BY ALL
), leaders AS (
    SELECT repository_id, file_id, uuid, count(DISTINCT rev) AS written
    FROM touches WHERE uuid IS NOT NULL GROUP BY repository_id, file_id, uuid
    QUALIFY row_number() OVER (PARTITION BY repository_id, file_id ORDER BY written DESC, uuid) = 1
)
SELECT repository_id,
       CAST(row_number() OVER (PARTITION BY repository_id ORDER BY commits DESC, file_id)
           AS INTEGER) AS place,
       file_id, commits, authors, uuid AS main_author, coalesce(written, 0) AS main_author_commits
FROM files LEFT JOIN leaders USING (repository_id, file_id)
QUALIFY place <= 10
