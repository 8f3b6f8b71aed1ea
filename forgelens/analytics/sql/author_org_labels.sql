SELECT author_uuid, org_id, org_name, any_value(author_name) || ' (' || org_name || ')' AS label,
       count(*) AS commits, min(commit_date) AS first_commit, max(commit_date) AS last_commit
FROM $commit_table
GROUP BY author_uuid, org_id, org_name
