WITH signals AS (
    SELECT id, issue_id, changed_on,
           CASE WHEN (field = 'Upload' OR (field = 'status' AND new_value = 'UPLOADED'))
                    THEN 'upload'
                WHEN field IN ('Code-Review', 'Verified') AND new_value IN ('-1', '-2')
                    THEN 'objection'
                WHEN field = 'status' AND new_value IN ('MERGED', 'ABANDONED') THEN 'closing'
           END AS signal
    FROM review_changes
    WHERE issue_id IS NOT NULL AND changed_on IS NOT NULL AND signal IS NOT NULL
), turns AS (
    SELECT *, lead(signal) OVER history AS next_signal,
           coalesce(date_sub('second', changed_on, lead(changed_on) OVER history), 0) AS seconds
    FROM signals
    WINDOW history AS (PARTITION BY issue_id ORDER BY changed_on, id)
)
SELECT issue_id,
       CAST(sum(if(signal = 'upload', seconds, 0)) AS BIGINT) AS reviewer_seconds,
       CAST(sum(if(signal = 'objection', seconds, 0)) AS BIGINT) AS submitter_seconds,
       count(*) FILTER (WHERE signal = 'objection' AND next_signal = 'upload') AS rework_rounds,
       max(signal) FILTER (WHERE next_signal IS NULL) AS last_signal
FROM turns
GROUP BY issue_id
