-- The loose build is the exact one over tables in a standard spelling, with the original put back.
WITH loose_repos AS (
    WITH repositories AS (
        SELECT * REPLACE (lower(rtrim(uri, ' ')) AS uri, lower(rtrim(type, ' ')) AS type)
        FROM repositories
    ), project_repositories AS (
        SELECT * REPLACE (lower(rtrim(repository_name, ' ')) AS repository_name)
        FROM project_repositories)
    SELECT * FROM $repo_table
), respelled_commits AS (
    WITH scmlog AS (SELECT * REPLACE (lower(rtrim(rev, ' ')) AS rev) FROM scmlog),
         branches AS (SELECT * FROM branches WHERE lower(rtrim(name, ' ')) = 'master')
    SELECT * FROM $commit_table
), loose_commits AS (
    SELECT c.* REPLACE (s.rev AS hash, r.project_id AS project_id, r.project_name AS project_name)
    FROM respelled_commits c
    JOIN scmlog s ON s.id = c.id
    LEFT JOIN loose_repos r ON r.repo_id = c.repo_id
), respelled_reviews AS (
    WITH issues AS (
        SELECT * REPLACE (lower(rtrim(issue, ' ')) AS issue) FROM issues
    ), review_changes AS (
        SELECT * REPLACE (
            replace(lower(rtrim(field, ' ')), 'upload', 'Upload') AS field,
            lower(rtrim(old_value, ' ')) AS old_value,
            CASE lower(rtrim(new_value, ' ')) WHEN 'uploaded' THEN 'UPLOADED'
                WHEN 'merged' THEN 'MERGED' WHEN 'abandoned' THEN 'ABANDONED' END AS new_value)
        FROM review_changes)
    SELECT * FROM $review_table
), loose_reviews AS (
    SELECT r.* REPLACE (i.issue AS review) FROM respelled_reviews r JOIN issues i ON i.id = r.id
), loose_events AS (
    FROM (
        SELECT c.id, i.issue AS review, p.uuid, c.field, c.old_value AS patchset,
               c.new_value AS tag, c.changed_on AS event_date, u.name, u.is_bot AS bot, r.opened,
               r.closed, r.branch, r.project, r.patchsets, r.status, r.timeopen, r.dashboard
        FROM review_changes c
        JOIN issues i ON i.id = c.issue_id
        JOIN people_uidentities p ON p.people_id = c.changed_by AND p.family = 'scr'
        JOIN uidentities u ON u.uuid = p.uuid
        JOIN loose_reviews r ON r.review = i.issue
        WHERE lower(rtrim(c.field, ' ')) != 'upload')
    WHERE COLUMNS(*) IS NOT NULL
), exact AS (
    SELECT 'repo' AS doc_type, repo_id AS id, to_json(t) AS document FROM $repo_table t
    UNION ALL SELECT 'commit', id, to_json(t) FROM $master_commit_table t
    UNION ALL SELECT 'review', id, to_json(t) FROM $review_table t
    UNION ALL SELECT 'event', id, to_json(t) FROM $review_event_table t
), loose AS (
    SELECT 'repo' AS doc_type, repo_id AS id, to_json(t) AS document, * FROM loose_repos t
    UNION ALL BY NAME SELECT 'commit' AS doc_type, to_json(t) AS document, * FROM loose_commits t
    UNION ALL BY NAME SELECT 'review' AS doc_type, to_json(t) AS document, * FROM loose_reviews t
    UNION ALL BY NAME SELECT 'event' AS doc_type, to_json(t) AS document, * FROM loose_events t
)
SELECT doc_type, id,
       CASE WHEN e.document IS NULL THEN 'only_loose' WHEN l.document IS NULL THEN 'only_exact'
            ELSE 'changed' END AS difference,
       if(difference = 'changed', array_to_string([
           key FOR key IN json_keys(l.document)
           IF json_extract_string(e.document, key) IS DISTINCT FROM json_extract_string(l.document, key)
       ], ','), NULL) AS changed_columns,
       branch_name, project_name, opened, closed
FROM exact e FULL JOIN loose l USING (doc_type, id)
WHERE e.document IS DISTINCT FROM l.document
