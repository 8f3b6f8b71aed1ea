WITH verdicts AS (
    SELECT *, min(changed_on) FILTER (WHERE new_value = '-1')
                  OVER (PARTITION BY changed_by, issue_id, old_value) AS failed_on
    FROM review_changes
    WHERE field = 'Verified' AND new_value IN ('-1', '1') AND old_value != ''
      AND issue_id IS NOT NULL AND changed_by IS NOT NULL AND changed_on IS NOT NULL
), checks AS (
    SELECT changed_by, failed_on, CAST(date_trunc('month', min(changed_on)) AS DATE) AS month,
           min(changed_on) FILTER (WHERE new_value = '1' AND changed_on > failed_on) AS cleared_on
    FROM verdicts GROUP BY changed_by, issue_id, old_value, failed_on
)
SELECT changed_by, month, count(*) AS checks, count(failed_on) AS failed,
       count(cleared_on) AS flaky,
       CAST(coalesce(sum(date_sub('second', failed_on, cleared_on)), 0) AS BIGINT) AS lost_seconds
FROM checks
GROUP BY changed_by, month
