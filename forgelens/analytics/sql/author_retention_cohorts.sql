WITH active AS (
    SELECT DISTINCT uuid, CAST(date_trunc('quarter', author_date) AS DATE) AS quarter
    FROM $authored_log
    WHERE author_date IS NOT NULL
      AND id IN (SELECT min(id) FROM scmlog WHERE rev IS NOT NULL GROUP BY rev)
), careers AS (
    SELECT uuid, min(quarter) AS cohort, max(quarter) AS final,
           count(*) OVER (PARTITION BY min(quarter)) AS cohort_size
    FROM active GROUP BY uuid
)
SELECT cohort, CAST(date_sub('month', cohort, quarter) // 3 AS INTEGER) AS age,
       count(*) AS active_authors, count(*) FILTER (WHERE quarter = final) AS last_seen_authors,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN careers USING (uuid)
GROUP BY cohort, age, cohort_size
