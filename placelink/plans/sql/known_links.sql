-- The distinct pairs of a stored record and a stored place that cites it.
SELECT DISTINCT dnb_id, gaz_id FROM gaz_ident_gnd JOIN dnb_meta ON dnb_id = gnd_id JOIN gaz_meta USING (gaz_id)
