SELECT project, CAST(date_trunc('month', closed) AS DATE) AS month,
       count(*) FILTER (WHERE status = 'MERGED') AS merged,
       count(*) FILTER (WHERE status = 'ABANDONED') AS abandoned,
       count(DISTINCT uuid) AS submitters,
       quantile_cont(timeopen, 0.5) FILTER (WHERE status = 'MERGED') AS median_days,
       avg(patchsets) FILTER (WHERE status = 'MERGED') AS mean_patchsets
FROM $review_table
WHERE project IS NOT NULL AND timeopen >= 0 AND status IN ('MERGED', 'ABANDONED')
GROUP BY ALL
