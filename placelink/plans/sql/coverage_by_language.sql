SELECT coalesce(nullif(pref_lang, ''), 'und') AS lang, count(*) AS n_places,
    count(*) FILTER (gaz_id IN (SELECT gaz_id FROM gaz_name WHERE title != '')) AS n_with_names,
    count(*) FILTER (gaz_id IN (SELECT gaz_id FROM gaz_ident_geonames WHERE geonames_id IS NOT NULL))
        AS n_with_geonames,
    count(*) FILTER (gaz_id IN (SELECT gaz_id FROM gaz_ident_gnd WHERE gnd_id != '')) AS n_citing,
    count(linked.gaz_id) AS n_linked, n_linked / n_places AS linked_share
FROM first_places LEFT JOIN (SELECT DISTINCT gaz_id FROM known_links) AS linked USING (gaz_id) GROUP BY 1
