WITH compared AS (
    SELECT dnb_id, gaz_id, max(SCORE(r.key, p.key)) AS jarow,
        CASE bool_or(owl_geonames = geonames_id) WHEN true THEN 'agree' WHEN false THEN 'conflict'
            ELSE 'unknown' END AS geonames
    FROM known_links JOIN keyed_records AS r USING (dnb_id) JOIN keyed_places AS p USING (gaz_id)
    LEFT JOIN gaz_ident_geonames USING (gaz_id) GROUP BY dnb_id, gaz_id
)
SELECT *, geonames = 'conflict' OR geonames = 'unknown' AND coalesce(jarow < 0.8, false) AS suspect FROM compared
