WITH RECURSIVE worded AS (
    SELECT doc_id, row_number() OVER () AS doc_row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_row,
        string_agg(word, ' ') OVER (PARTITION BY doc_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT doc_id, doc_row, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_row) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a_row, b_row
    FROM (SELECT a.doc_row AS a_row, b.doc_row AS b_row, count(*) AS shared
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sized AS a ON a.doc_row = a_row JOIN sized AS b ON b.doc_row = b_row
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
        AND a.doc_id IS NOT NULL AND b.doc_id IS NOT NULL
), reached(doc_row, reached_id) AS (
    SELECT doc_row, doc_id FROM sized
    UNION SELECT b_row, reached_id FROM reached JOIN links ON a_row = doc_row
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sized JOIN reached USING (doc_row) GROUP BY doc_row, doc_id, n_shingles
