SELECT *, if(n_tied > 0, EXISTS (FROM gaz_ident_gnd WHERE gnd_id = dnb_id), NULL) AS already_cited FROM (
    SELECT gaz_id, min(dnb_id) AS dnb_id, max(jarow) AS jarow, count(dnb_id) AS n_tied
    FROM first_places LEFT JOIN closest_records USING (gaz_id)
    WHERE gaz_id NOT IN (SELECT gaz_id FROM gaz_ident_gnd WHERE gnd_id != '') GROUP BY ALL
)
