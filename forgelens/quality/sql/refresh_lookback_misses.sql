WITH own_commits AS (
    SELECT r.community, c.author_date, c.commit_date
    FROM $commit_candidates c JOIN repositories r ON r.id = c.repo_id
    WHERE c.affiliated
    QUALIFY row_number() OVER (PARTITION BY r.community, c.hash ORDER BY c.id) = 1
)
SELECT community, lookback_days, count(*) AS commits,
       count(*) FILTER (WHERE author_date + to_days(lookback_days) <= commit_date) AS missed,
       missed / commits AS share
FROM (SELECT *, unnest([1, 7, 30, 90, 365]) AS lookback_days FROM own_commits)
WHERE author_date IS NOT NULL AND commit_date IS NOT NULL
GROUP BY community, lookback_days
