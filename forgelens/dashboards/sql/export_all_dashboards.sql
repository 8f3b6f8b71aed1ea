WITH work AS (
    SELECT r.community, s.commit_date, u.uuid, a.branch_id
    FROM scmlog s
    JOIN repositories r ON r.id = s.repository_id
    JOIN people_uidentities p ON p.people_id = s.author_id AND p.family = 'scm'
    JOIN uidentities u ON u.uuid = p.uuid
    JOIN actions a ON a.commit_id = s.id
), hashes AS (
    SELECT DISTINCT r.community, c.hash
    FROM $commit_candidates c JOIN repositories r ON r.id = c.repo_id
    WHERE c.affiliated
), orgs AS (
    SELECT DISTINCT community, organization_id, organization_name
    FROM work JOIN enrollments USING (uuid) JOIN branches ON branches.id = branch_id
    WHERE (start_date IS NULL OR (start_date < commit_date AND commit_date < end_date))
      AND organization_id IS NOT NULL AND organization_name IS NOT NULL
    UNION ALL
    SELECT DISTINCT community, 0, 'Unknown' FROM repositories
), exported (dashboard, export) AS (
    SELECT community, unnest(['scm-commits', 'scm-messages']) FROM hashes
    UNION ALL SELECT community, 'scm-orgs' FROM orgs
    UNION ALL SELECT community, 'scm-repos' FROM repositories
    UNION ALL SELECT community, 'scm-persons' FROM work GROUP BY community, uuid
    UNION ALL SELECT dashboard, 'scr-reviews' FROM $build_all_dashboards WHERE doc_type = 'review'
), exports (dashboard, export) AS (
    SELECT community,
           unnest(['scm-commits', 'scm-messages', 'scm-orgs', 'scm-repos', 'scm-persons'])
    FROM repositories
    UNION SELECT community, 'scr-reviews' FROM trackers
)
SELECT dashboard, export, count(exported.export) AS rows
FROM exports LEFT JOIN exported USING (dashboard, export)
GROUP BY ALL
