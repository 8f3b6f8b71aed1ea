WITH uses AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, count(doc_id) AS terms FROM uses
), counts AS (
    SELECT doc_id, term, count(*) AS tf,
           count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM uses WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), shares AS (
    SELECT doc_id, term,
           CAST(floor(1000 * ln((2 * size + 2) / (2 * df + 1))) AS BIGINT)
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * size // terms))) AS share
    FROM counts, corpus
), scores AS (
    SELECT item_id, doc_id, CAST(sum(share) AS BIGINT) AS score
    FROM (SELECT DISTINCT item_id, term FROM uses WHERE doc_id IS NULL) JOIN shares USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
