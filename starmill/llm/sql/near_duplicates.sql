-- uses: document_words
WITH RECURSIVE placed AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        generate_subscripts(words, 1) AS place,
        translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM document_words
), shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT
            doc_id,
            string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM placed
        QUALIFY place <= greatest(n_words - 3, 1)
    )
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable (doc_id, member) AS (
    SELECT doc_id, doc_id FROM document_words
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON member = one
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(member) AS component_id,
    doc_id = min(member) AS kept
FROM reachable
GROUP BY doc_id
