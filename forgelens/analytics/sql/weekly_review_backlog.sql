WITH mondays AS (
    SELECT *, unnest(generate_series(
        CAST(date_trunc('week', opened) AS TIMESTAMP), closed, INTERVAL 7 DAY)) AS monday
    FROM $review_table WHERE project IS NOT NULL
)
SELECT project, CAST(monday AS DATE) AS week, count(*) AS open_reviews,
       count(DISTINCT uuid) AS submitters,
       max(date_sub('second', opened, monday) // 86400) AS oldest_days,
       count(*) FILTER (WHERE opened + INTERVAL 30 DAY <= monday) AS stale_reviews
FROM mondays WHERE opened <= monday AND monday < closed
GROUP BY ALL
