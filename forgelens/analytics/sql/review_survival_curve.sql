WITH days AS (
    SELECT project, timeopen AS days,
           CAST(sum(count(*)) OVER (PARTITION BY project ORDER BY timeopen DESC) AS BIGINT)
               AS at_risk,
           count(*) FILTER (WHERE status IN ('MERGED', 'ABANDONED')) AS ended,
           count(*) - ended AS censored
    FROM $review_table WHERE project IS NOT NULL AND timeopen >= 0
    GROUP BY project, timeopen
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY project ORDER BY days) AS still_open
FROM days
