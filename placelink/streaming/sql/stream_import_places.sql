SELECT seq, gaz_id, pref_title, pref_lang, count(*) FILTER (table_name = 'gaz_name') AS n_names,
    count(*) FILTER (table_name LIKE 'gaz_ident%') AS n_identifiers
FROM parsed_places JOIN delivered_place_rows USING (seq, gaz_id) GROUP BY ALL
