WITH titled AS (
    SELECT * FROM issues WHERE project IS NOT NULL AND summary IS NOT NULL
), words AS (
    SELECT id, project, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{Nd}]+'))) AS term
    FROM titled
), scored AS (
    SELECT project, term, count(DISTINCT id) AS reviews,
           reviews * ln(1 + (SELECT count(DISTINCT project) FROM titled)
                            / count(*) OVER (PARTITION BY term)) AS score
    FROM words WHERE length(term) >= 3 GROUP BY project, term
)
SELECT project,
       CAST(row_number() OVER (PARTITION BY project ORDER BY round(score, 9) DESC, term) AS INTEGER)
           AS place,
       term, reviews, score
FROM scored
QUALIFY place <= 10
