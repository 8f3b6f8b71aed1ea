WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang
), frequent AS (
    SELECT lang, gram, array_to_string(gram, ' ') AS phrase, count(*) AS f
    FROM (
        SELECT lang, unnest([words[s:s + width - 1] FOR s IN range(1, len(words) - width + 2)]) AS gram
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS width FROM pieces))
    GROUP BY lang, gram
    HAVING f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(gram))) AS k
    FROM frequent c
    WHERE NOT EXISTS (
        FROM frequent o
        WHERE o.lang = c.lang AND len(o.gram) > len(c.gram) AND o.f >= c.f
          AND contains(' ' || o.phrase || ' ', ' ' || c.phrase || ' '))
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n,
           CAST(1000::HUGEINT * c.f * n // (head.f::HUGEINT * tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
