WITH names AS (
    SELECT dnb_id, gaz_id,
        trim(translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS link_key
    FROM (FROM record_name_keys UNION ALL BY NAME FROM place_name_keys)
)
SELECT r.dnb_id, p.gaz_id, count(DISTINCT link_key) AS n_shared, min(link_key) AS first_key
FROM names AS r JOIN names AS p USING (link_key)
WHERE link_key != '' AND r.dnb_id IS NOT NULL AND p.gaz_id IS NOT NULL GROUP BY ALL
