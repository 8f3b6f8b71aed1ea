-- Every way in which a log row could stand for its hash. A row outside all of its author's
-- enrollments appears without an employer and with `affiliated` false.
SELECT s.id, s.author_date, s.commit_date,
       s.author_date - to_seconds(s.author_date_tz) AS utc_author,
       s.commit_date - to_seconds(s.commit_date_tz) AS utc_commit,
       left(ltrim(s.message, ' '), 30) AS message,
       s.rev AS hash,
       CAST((s.author_date_tz // 3600 + 36) % 24 - 12 AS BIGINT) AS tz,
       u.uuid AS author_uuid, u.name AS author_name, u.is_bot AS bot,
       l.added, l.removed,
       e.organization_id AS org_id, e.organization_name AS org_name,
       s.repository_id AS repo_id, r.repo_name, r.project_id, r.project_name,
       b.name AS branch_name,
       'Dashboard' AS dashboard,
       e.uuid IS NOT NULL OR u.uuid NOT IN (SELECT uuid FROM enrollments) AS affiliated
FROM scmlog s
JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
JOIN uidentities u ON u.uuid = p.uuid
JOIN actions a ON a.commit_id = s.id
JOIN branches b ON b.id = a.branch_id
LEFT JOIN enrollments e ON e.uuid = u.uuid
    AND (e.start_date IS NULL OR (e.start_date < s.commit_date AND s.commit_date < e.end_date))
LEFT JOIN commits_lines l ON l.commit_id = s.id
LEFT JOIN $repo_table r ON r.repo_id = s.repository_id
