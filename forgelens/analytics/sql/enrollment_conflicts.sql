WITH periods AS (
    SELECT * FROM enrollments WHERE start_date < end_date
), pieces AS (
    SELECT uuid, bound AS from_date, lead(bound) OVER (PARTITION BY uuid ORDER BY bound) AS to_date
    FROM (SELECT uuid, start_date AS bound FROM periods UNION SELECT uuid, end_date FROM periods)
    QUALIFY to_date IS NOT NULL
), classified AS (
    SELECT *, CASE (SELECT count(*) FROM (
                        SELECT DISTINCT organization_id FROM periods e
                        WHERE e.uuid = p.uuid AND start_date <= from_date AND from_date < end_date))
              WHEN 0 THEN 'gap' WHEN 1 THEN 'fine' ELSE 'overlap' END AS kind
    FROM pieces p
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY from_date)
              - row_number() OVER (PARTITION BY uuid, kind ORDER BY from_date) AS run
    FROM classified
), stretches AS (
    SELECT uuid, kind, min(from_date) AS from_date, max(to_date) AS to_date
    FROM runs WHERE kind != 'fine' GROUP BY uuid, kind, run
)
SELECT t.uuid, kind, from_date, to_date, count(DISTINCT s.rev) AS commits
FROM stretches t
LEFT JOIN $authored_log s ON s.uuid = t.uuid AND from_date <= commit_date AND commit_date < to_date
GROUP BY ALL
