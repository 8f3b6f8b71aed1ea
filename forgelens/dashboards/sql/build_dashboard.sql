SELECT 'commit' AS doc_type, id, hash AS label, author_uuid AS uuid, utc_commit AS doc_date
FROM $master_commit_table
UNION ALL SELECT 'repo', repo_id, repo_name, NULL, NULL FROM $repo_table
UNION ALL SELECT 'review', id, review, uuid, closed FROM $review_table
UNION ALL SELECT 'event', id, review, uuid, event_date FROM $review_event_table
