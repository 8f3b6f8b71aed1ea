WITH authors AS (
    SELECT project_id, author_uuid, author_name,
           first(org_name ORDER BY utc_commit DESC NULLS LAST, id DESC) AS org_name,
           count(*) AS commits,
           CAST(sum(coalesce(added, 0) + coalesce(removed, 0)) AS BIGINT) AS lines
    FROM $human_commits WHERE project_id IS NOT NULL
    GROUP BY project_id, author_uuid, author_name
)
SELECT project_id,
       CAST(row_number() OVER (PARTITION BY project_id
           ORDER BY commits DESC, lines DESC, author_uuid) AS INTEGER) AS place,
       author_uuid, author_name, org_name, commits, lines
FROM authors
QUALIFY place <= 10
