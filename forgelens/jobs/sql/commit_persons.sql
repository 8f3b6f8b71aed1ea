SELECT uuid, name, is_bot AS bot, row_number() OVER (ORDER BY uuid) - 1 AS id
FROM uidentities
WHERE uuid IN (
    SELECT p.uuid
    FROM scmlog s
    JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
    JOIN actions a ON a.commit_id = s.id
    JOIN branches b ON b.id = a.branch_id AND b.name = 'master')
