SELECT c.id, c.author_date AS date, p.id AS author, c.org_id AS org, c.repo_id AS repo, c.tz
FROM $master_commit_table c
JOIN $commit_persons p ON p.uuid = c.author_uuid
