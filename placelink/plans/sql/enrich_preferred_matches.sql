SELECT dnb_id, pref_name, gnd_id, pref_title, jarow
FROM match_preferred_names
JOIN dnb_meta AS record ON record.id = dnb_meta_id
JOIN gaz_meta AS place ON place.id = gaz_meta_id
JOIN gaz_ident_gnd USING (gaz_id)
