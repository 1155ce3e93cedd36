SELECT *,
    EXISTS (FROM gaz_ident_gnd AS x JOIN gaz_ident_gnd AS y USING (gnd_id)
            WHERE x.gaz_id = gaz_id_a AND y.gaz_id = gaz_id_b AND gnd_id != '') AS same_gnd,
    EXISTS (FROM gaz_ident_geonames AS x JOIN gaz_ident_geonames AS y USING (geonames_id)
            WHERE x.gaz_id = gaz_id_a AND y.gaz_id = gaz_id_b) AS same_geonames
FROM (
    SELECT a.gaz_id AS gaz_id_a, b.gaz_id AS gaz_id_b, max(SCORE(a.key, b.key)) AS jarow
    FROM keyed_places AS a JOIN keyed_places AS b ON a.gaz_id < b.gaz_id GROUP BY 1, 2
) WHERE jarow >= 0.9
