WITH pairs AS (
    SELECT r.table_name, r.id AS record_row, p.id AS place_row, string_split(r.key, '') AS a, string_split(p.key, '') AS b
    FROM core_keys AS r JOIN core_keys AS p ON p.table_name = replace(r.table_name, 'dnb', 'gaz')
    WHERE r.table_name LIKE 'dnb%' AND r.key != '' AND p.key != ''
        AND 5 * abs(length(r.key) - length(p.key)) <= greatest(length(r.key), length(p.key))
        -- DuckDB compares bytes, which for ASCII settles the pair; others get one-byte stand-ins.
        AND (strlen(r.key || p.key) > length(r.key || p.key)
             OR levenshtein(r.key, p.key) * 4 <= greatest(length(r.key), length(p.key)))
), scored AS MATERIALIZED (
    SELECT table_name, record_row, place_row, round(1 - levenshtein(
        array_to_string([chr(coalesce(list_position(shared, c) + 2, 1)) FOR c IN a], ''),
        array_to_string([chr(coalesce(list_position(shared, c) + 2, 2)) FOR c IN b], '')
    ) / greatest(len(a), len(b)), 9) AS score
    FROM (SELECT *, list_intersect(a, b) AS shared FROM pairs) WHERE score >= 0.8
)
SELECT DISTINCT ON (kind, dnb_id) * FROM (
    SELECT 'meta' AS kind, dnb_id, pref_name, NULL AS var_name, gnd_id, pref_title, NULL AS title, score
    FROM scored JOIN dnb_meta ON dnb_meta.id = record_row JOIN gaz_meta ON gaz_meta.id = place_row
    JOIN gaz_ident_gnd USING (gaz_id) WHERE table_name = 'dnb_meta'
    UNION ALL
    SELECT 'names', dnb_id, pref_name, var_name, gnd_id, pref_title, title, score
    FROM scored JOIN dnb_name ON dnb_name.id = record_row JOIN dnb_meta ON dnb_meta.id = dnb_meta_id
    JOIN gaz_name ON gaz_name.id = place_row JOIN gaz_meta USING (gaz_id) JOIN gaz_ident_gnd USING (gaz_id)
    WHERE table_name = 'dnb_name' AND score > 0.8
) ORDER BY score DESC, pref_name, var_name, gnd_id, pref_title, title
