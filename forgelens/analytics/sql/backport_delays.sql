WITH merged AS (
    SELECT i.id, i.project, i.branch, i.change_id, max(c.changed_on) AS merged_on
    FROM issues i JOIN review_changes c ON c.issue_id = i.id
    WHERE c.field = 'status' AND c.new_value = 'MERGED' AND c.changed_on IS NOT NULL
    GROUP BY ALL
)
SELECT b.id, b.project, b.branch, o.id AS original_id, b.merged_on,
       date_sub('second', o.merged_on, b.merged_on) // 86400 AS delay_days
FROM merged b
JOIN merged o ON o.change_id = b.change_id AND o.project = b.project AND o.branch = 'master'
WHERE starts_with(b.branch, 'stable/')
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY o.merged_on, o.id) = 1
