SELECT 'dashboard-scm' AS index_name, 'commit' AS doc_type, CAST(id AS VARCHAR) AS doc_id,
       * REPLACE (
           strftime(author_date, '%Y-%m-%dT%H:%M:%S') AS author_date,
           strftime(commit_date, '%Y-%m-%dT%H:%M:%S') AS commit_date,
           strftime(utc_author, '%Y-%m-%dT%H:%M:%S') AS utc_author,
           strftime(utc_commit, '%Y-%m-%dT%H:%M:%S') AS utc_commit)
FROM $commit_table
UNION ALL BY NAME
SELECT 'dashboard-scm' AS index_name, 'repo' AS doc_type, CAST(repo_id AS VARCHAR) AS doc_id, *
FROM $repo_table
