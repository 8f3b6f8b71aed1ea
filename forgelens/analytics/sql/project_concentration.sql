WITH work AS (
    SELECT * FROM $human_commits WHERE project_id IS NOT NULL
), authors AS (
    SELECT project_id, count(*) AS made, sum(count(*)) OVER (PARTITION BY project_id) AS total,
           sum(count(*)) OVER (PARTITION BY project_id ORDER BY count(*) DESC, author_uuid)
               AS so_far
    FROM work GROUP BY project_id, author_uuid
), orgs AS (
    SELECT project_id, count(*) AS made, sum(count(*)) OVER (PARTITION BY project_id) AS total,
           sum(count(*)) OVER (PARTITION BY project_id ORDER BY count(*) DESC, org_id) AS so_far
    FROM work WHERE org_id != 0 GROUP BY project_id, org_id
), differences AS (
    SELECT project_id, sum(abs(a.made - b.made)) AS difference
    FROM authors a JOIN authors b USING (project_id) GROUP BY project_id
), org_factors AS (
    SELECT project_id, count(*) AS org_factor
    FROM orgs WHERE 2 * (so_far - made) <= total GROUP BY 1
)
SELECT project_id, CAST(sum(made) AS BIGINT) AS commits, count(*) AS authors,
       count(*) FILTER (WHERE 2 * (so_far - made) <= total) AS author_factor,
       org_factor, difference / (2 * count(*) * sum(made)) AS gini
FROM authors JOIN differences USING (project_id) LEFT JOIN org_factors USING (project_id)
GROUP BY project_id, org_factor, difference
