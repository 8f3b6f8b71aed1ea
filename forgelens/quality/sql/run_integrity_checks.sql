SELECT 'repo_assignments' AS check_name,
       (SELECT count(DISTINCT repository_name) FROM project_repositories WHERE data_source = 'scm')
           AS examined,
       count(*) AS offenders, count(*) = 0 AS passed
FROM $check_repo_assignments
UNION ALL
SELECT 'identity_coverage', commits, commits - mapped_commits, passed FROM $check_identity_coverage
