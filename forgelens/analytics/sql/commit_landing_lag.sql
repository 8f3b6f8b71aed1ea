WITH lags AS (
    SELECT repo_id, date_sub('second', utc_author, utc_commit) AS lag
    FROM $commit_table WHERE repo_id IS NOT NULL AND lag IS NOT NULL
), listed AS (
    SELECT repo_id, count(*) AS commits, count(*) FILTER (WHERE lag < 0) AS clock_errors,
           list(lag ORDER BY lag) FILTER (WHERE lag >= 0) AS sorted
    FROM lags GROUP BY repo_id
)
SELECT repo_id, commits, clock_errors,
       sorted[(len(sorted) + 1) // 2] AS median_seconds,
       sorted[(9 * len(sorted) + 9) // 10] AS p90_seconds,
       sorted[-1] AS max_seconds
FROM listed
