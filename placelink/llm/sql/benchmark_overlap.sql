WITH worded AS MATERIALIZED (
    SELECT doc_id, item_id, is_item, row_number() OVER () AS text_row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), ahead AS MATERIALIZED (
    SELECT text_row, item_id, is_item, n_words, place,
        list(word) OVER (PARTITION BY text_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_words
    FROM (SELECT text_row, item_id, is_item, len(words) AS n_words, unnest(words) AS word,
              generate_subscripts(words, 1) AS place FROM worded)
), item_windows AS MATERIALIZED (
    SELECT item_id, next_words AS stretch FROM ahead WHERE is_item AND len(next_words) = least(n_words, 10)
), hits AS (
    SELECT text_row, item_id, unnest(range(place, place + len(stretch))) AS hit
    FROM (SELECT text_row, place, next_words[:size] AS stretch
          FROM ahead, (SELECT DISTINCT len(stretch) AS size FROM item_windows) WHERE NOT is_item)
    JOIN item_windows USING (stretch)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT text_row, doc_id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (text_row)
GROUP BY text_row, doc_id, n_words
