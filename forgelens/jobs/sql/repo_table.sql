SELECT r.id AS repo_id, r.name AS repo_name,
       coalesce(a.project_id, 0) AS project_id,
       coalesce(a.project_name, 'Unclassified') AS project_name
FROM repositories r
LEFT JOIN project_repositories a ON a.repository_name = r.uri AND r.type = 'git'
QUALIFY row_number() OVER (
    PARTITION BY r.id ORDER BY a.project_id NULLS LAST, a.project_name NULLS LAST) = 1
