WITH texts AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([words[n:n + 9] FOR n IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([words[n:n + width - 1] FOR n IN generate_series(1, len(words) - width + 1)])
               AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
