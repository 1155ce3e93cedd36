WITH sole AS (
    SELECT * FROM known_links
    QUALIFY count(*) OVER (PARTITION BY dnb_id) = 1 AND count(*) OVER (PARTITION BY gaz_id) = 1
), gained AS (
    SELECT gaz_id, list(name ORDER BY name) AS names
    FROM sole JOIN record_name_keys USING (dnb_id) ANTI JOIN place_name_keys USING (gaz_id, key)
    WHERE name != '' GROUP BY ALL
)
SELECT gaz_id, dnb_id, owl_loc, owl_viaf, owl_wikidata, coalesce(names, []) AS new_names
FROM sole JOIN first_records USING (dnb_id) LEFT JOIN gained USING (gaz_id)
