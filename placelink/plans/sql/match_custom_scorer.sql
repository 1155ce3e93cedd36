WITH pairs AS (
    SELECT r.id AS dnb_meta_id, p.id AS gaz_meta_id, string_split(r.key, '') AS a, string_split(p.key, '') AS b
    FROM keyed_records AS r JOIN keyed_places AS p ON r.key != '' AND p.key != ''
        -- DuckDB compares bytes, which for ASCII settles the pair; others get one-byte stand-ins.
        AND (strlen(r.key || p.key) > length(r.key || p.key)
             OR levenshtein(r.key, p.key) * 4 <= greatest(length(r.key), length(p.key)))
)
SELECT dnb_meta_id, gaz_meta_id,
    levenshtein(
        array_to_string([chr(coalesce(list_position(shared, c) + 2, 1)) FOR c IN a], ''),
        array_to_string([chr(coalesce(list_position(shared, c) + 2, 2)) FOR c IN b], ''))::INTEGER AS leven,
    round(1 - leven / greatest(len(a), len(b)), 9) AS score
FROM (SELECT *, list_intersect(a, b) AS shared FROM pairs) WHERE score >= 0.8
