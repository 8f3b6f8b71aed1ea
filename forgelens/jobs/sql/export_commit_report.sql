SELECT c.id, row_number() OVER (ORDER BY c.author_date NULLS FIRST, c.id) - 1 AS position,
       CAST(epoch(c.author_date) AS BIGINT) AS date, c.tz, c.message, c.hash,
       c.author_uuid, c.author_name, o.org_name, c.repo_name, c.project_name
FROM $master_commit_table c
LEFT JOIN (SELECT org_id, min(org_name) AS org_name FROM $commit_orgs GROUP BY org_id) o
    ON o.org_id = c.org_id
