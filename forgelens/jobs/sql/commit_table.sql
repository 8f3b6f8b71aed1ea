SELECT * EXCLUDE (affiliated)
    REPLACE (coalesce(org_id, 0) AS org_id, coalesce(org_name, 'Unknown') AS org_name)
FROM $commit_candidates c
WHERE affiliated
QUALIFY row_number() OVER (PARTITION BY hash
    ORDER BY id, c.org_id NULLS LAST, c.org_name NULLS LAST, branch_name NULLS LAST) = 1
