WITH dated AS (
    SELECT CAST(year(author_date) AS INTEGER) AS year, tz, author_uuid
    FROM $human_commits WHERE author_date IS NOT NULL AND tz IS NOT NULL
), homes AS (
    SELECT year, author_uuid, tz AS home FROM dated GROUP BY year, author_uuid, tz
    QUALIFY row_number() OVER (PARTITION BY year, author_uuid ORDER BY count(*) DESC, tz) = 1
)
SELECT year, tz, count(*) AS commits, count(DISTINCT author_uuid) AS authors,
       count(DISTINCT author_uuid) FILTER (WHERE tz = home) AS home_authors,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM dated JOIN homes USING (year, author_uuid)
GROUP BY year, tz
