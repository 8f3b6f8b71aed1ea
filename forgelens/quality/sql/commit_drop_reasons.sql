WITH kept AS (SELECT id, hash FROM $master_commit_table)
SELECT s.id, s.rev,
       CASE WHEN p.uuid IS NULL THEN 'unmapped_author'
            WHEN p.uuid NOT IN (SELECT uuid FROM uidentities) THEN 'unknown_person'
            WHEN NOT EXISTS (SELECT 1 FROM actions a WHERE a.commit_id = s.id) THEN 'no_actions'
            WHEN NOT EXISTS (
                SELECT 1 FROM actions a JOIN branches b ON b.id = a.branch_id
                WHERE a.commit_id = s.id AND b.name = 'master') THEN 'not_on_master'
            WHEN p.uuid IN (SELECT uuid FROM enrollments) AND NOT EXISTS (
                SELECT 1 FROM enrollments e
                WHERE e.uuid = p.uuid AND (e.start_date IS NULL
                    OR (e.start_date < s.commit_date AND s.commit_date < e.end_date)))
                THEN 'outside_enrollments'
            ELSE 'duplicate_hash' END AS reason,
       kept.id AS kept_id
FROM scmlog s
LEFT JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
LEFT JOIN kept ON kept.hash IS NOT DISTINCT FROM s.rev
WHERE s.id NOT IN (SELECT id FROM kept)
