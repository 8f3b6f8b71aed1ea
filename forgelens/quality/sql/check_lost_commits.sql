SELECT rev, min(author_id) AS author_id
FROM scmlog s
WHERE NOT EXISTS (
    SELECT 1 FROM scmlog other
    JOIN people_uidentities p ON p.people_id = other.author_id AND p.family = 'scm'
    WHERE other.rev = s.rev)
GROUP BY rev
