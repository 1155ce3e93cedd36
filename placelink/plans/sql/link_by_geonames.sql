SELECT DISTINCT dnb_id, gaz_id, geonames_id,
    EXISTS (FROM gaz_ident_gnd AS c WHERE c.gaz_id = gaz_meta.gaz_id AND gnd_id = dnb_id) AS cited
FROM dnb_meta JOIN gaz_ident_geonames ON geonames_id = owl_geonames JOIN gaz_meta USING (gaz_id)
