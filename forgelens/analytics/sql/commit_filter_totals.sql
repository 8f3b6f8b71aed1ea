WITH views AS (
    SELECT *, unnest(['---', 'p--', '-o-', '--y', 'po-', 'p-y', '-oy', 'poy']) AS filters
    FROM $commit_table
)
SELECT filters,
       if(contains(filters, 'p'), project_id, NULL) AS project_id,
       if(contains(filters, 'o'), org_id, NULL) AS org_id,
       if(contains(filters, 'y'), CAST(year(author_date) AS INTEGER), NULL) AS year,
       count(*) AS commits, count(DISTINCT author_uuid) AS authors,
       count(DISTINCT repo_id) AS repositories,
       CAST(sum(coalesce(added, 0)) AS BIGINT) AS added,
       CAST(sum(coalesce(removed, 0)) AS BIGINT) AS removed
FROM views
GROUP BY 1, 2, 3, 4
