WITH RECURSIVE held AS (
    SELECT 'dnb:' || dnb_id AS entry, owl_geonames AS geonames_id FROM dnb_meta
    UNION SELECT 'gaz:' || gaz_id, geonames_id FROM gaz_meta LEFT JOIN gaz_ident_geonames USING (gaz_id)
), joined AS (
    SELECT x.entry AS a, y.entry AS b FROM held AS x JOIN held AS y USING (geonames_id)
    UNION SELECT 'dnb:' || dnb_id, 'gaz:' || gaz_id FROM known_links
    UNION SELECT 'dnb:' || dnb_id, 'dnb:' || owl_gnd FROM dnb_meta WHERE owl_gnd IN (SELECT dnb_id FROM dnb_meta)
), reached(entry, a) AS (
    SELECT entry, entry FROM held
    UNION SELECT entry, b FROM reached JOIN (FROM joined UNION SELECT b, a FROM joined) USING (a)
)
SELECT entry, min(a) AS cluster, count(*) FILTER (a LIKE 'dnb:%') AS n_records,
    count(*) FILTER (a LIKE 'gaz:%') AS n_places
FROM reached GROUP BY ALL
