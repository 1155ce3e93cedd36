SELECT row_number() OVER (ORDER BY gaz_id, id) AS position, gaz_id, pref_title, pref_lang
FROM gaz_meta QUALIFY position <= 2000
