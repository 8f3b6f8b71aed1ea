SELECT DISTINCT e.organization_id AS org_id, e.organization_name AS org_name
FROM scmlog s
JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
JOIN uidentities u ON u.uuid = p.uuid
JOIN enrollments e ON e.uuid = u.uuid
JOIN actions a ON a.commit_id = s.id
JOIN branches b ON b.id = a.branch_id
WHERE (e.start_date IS NULL OR (e.start_date < s.commit_date AND s.commit_date < e.end_date))
  AND e.organization_id IS NOT NULL AND e.organization_name IS NOT NULL
UNION ALL
SELECT 0, 'Unknown'
