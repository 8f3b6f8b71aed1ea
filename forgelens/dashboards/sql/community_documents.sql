-- The listing of every community's documents, with all their other fields as a list of texts.
WITH listed AS (
    SELECT * FROM $build_all_dashboards
), commits AS (
    SELECT c.* EXCLUDE (affiliated)
        REPLACE (coalesce(org_id, 0) AS org_id, coalesce(org_name, 'Unknown') AS org_name)
    FROM $commit_candidates c
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY c.org_id NULLS LAST, c.org_name NULLS LAST, branch_name NULLS LAST) = 1
), reviews AS (
    WITH issues AS (SELECT * REPLACE (CAST(id AS VARCHAR) AS issue) FROM issues)
    SELECT * EXCLUDE (closed, timeopen) FROM $review_table
), events AS (
    SELECT c.id, c.field, c.new_value, u.name, u.is_bot, chosen.doc_date,
           if(regexp_full_match(old_value, '\s*[+-]?[0-9]+\s*'), try_cast(old_value AS INT), NULL),
           r.opened, r.branch, r.project, r.patchsets, r.status
    FROM listed e
    JOIN review_changes c ON c.id = e.id AND e.doc_type = 'event'
    JOIN uidentities u ON u.uuid = e.uuid
    JOIN listed chosen
      ON chosen.doc_type = 'review' AND chosen.dashboard = e.dashboard AND chosen.label = e.label
    JOIN reviews r ON r.id = chosen.id
), contents (doc_type, id, fields) AS (
    SELECT 'commit', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM commits
    UNION ALL SELECT 'repo', repo_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM $repo_table
    UNION ALL SELECT 'review', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM reviews
    UNION ALL SELECT 'event', id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM events
)
SELECT * FROM listed JOIN contents USING (doc_type, id)
