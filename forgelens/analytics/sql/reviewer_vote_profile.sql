WITH votes AS (
    SELECT * FROM $review_event_table
    WHERE field = 'Code-Review' AND bot != 1 AND tag IN ('-2', '-1', '1', '2')
    QUALIFY row_number() OVER (
        PARTITION BY uuid, review, patchset ORDER BY event_date DESC, id DESC) = 1
)
SELECT uuid, CAST(year(event_date) AS INTEGER) AS year, name,
       count(*) FILTER (WHERE tag = '-2') AS minus_two,
       count(*) FILTER (WHERE tag = '-1') AS minus_one,
       count(*) FILTER (WHERE tag = '1') AS plus_one,
       count(*) FILTER (WHERE tag = '2') AS plus_two,
       count(DISTINCT review) AS reviews, count(DISTINCT project) AS projects,
       count(*) FILTER (WHERE (tag, status) IN (('-2', 'MERGED'), ('2', 'ABANDONED'))) AS overruled
FROM votes
GROUP BY ALL
