WITH commits AS (
    SELECT id, rev, message FROM scmlog WHERE rev IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rev ORDER BY id) = 1
), lines AS (
    SELECT id, rtrim(unnest(parts), chr(13) || chr(9) || ' ') AS line,
           generate_subscripts(parts, 1) AS number
    FROM (SELECT id, string_split(message, chr(10)) AS parts FROM commits)
), trailers AS (
    SELECT id, right(arg_max(line, number), 41) AS change_id
    FROM lines WHERE regexp_full_match(line, 'Change-Id: I[0-9a-f]{40}') GROUP BY id
)
SELECT c.id, c.rev AS hash, t.change_id, count(i.id) OVER (PARTITION BY c.id) AS reviews,
       i.id AS issue_id,
       CASE WHEN t.change_id IS NULL THEN 'no_trailer' WHEN i.id IS NULL THEN 'unknown_change'
            WHEN i.status = 'MERGED' THEN 'merged' ELSE 'not_merged' END AS link
FROM commits c
LEFT JOIN trailers t ON t.id = c.id
LEFT JOIN issues i ON i.change_id = t.change_id
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY i.status IS DISTINCT FROM 'MERGED', i.id) = 1
