SELECT min(project_id) AS project_id, 'scm' AS data_source, repository_name, count(*) AS number
FROM project_repositories a
WHERE a.data_source = 'scm' AND repository_name IS NOT NULL
GROUP BY repository_name
HAVING count(*) > 1
