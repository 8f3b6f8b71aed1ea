WITH dated AS (
    SELECT * FROM $human_commits WHERE author_date IS NOT NULL
), days AS (
    SELECT org_id, count(*) AS total, unnest(range(1, 8)) AS weekday FROM dated GROUP BY org_id
), cells AS (
    SELECT *, unnest(range(24)) AS hour FROM days
)
SELECT c.org_id, CAST(c.weekday AS INTEGER) AS weekday, CAST(c.hour AS INTEGER) AS hour,
       count(d.id) AS commits, count(d.id) / c.total AS share
FROM cells c
LEFT JOIN dated d
    ON d.org_id = c.org_id AND isodow(d.author_date) = c.weekday AND hour(d.author_date) = c.hour
GROUP BY c.org_id, c.weekday, c.hour, c.total
