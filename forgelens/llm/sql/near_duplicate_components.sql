WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[n:n + 4], ' ') FOR n IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable r
GROUP BY doc_id
