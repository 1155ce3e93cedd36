SELECT key AS name_key, count(DISTINCT dnb_id) AS n_records, count(DISTINCT gaz_id) AS n_places,
    n_records * n_places AS n_pairs, count(DISTINCT coalesce(pref_name, pref_title)) AS n_spellings
FROM (FROM keyed_records UNION ALL BY NAME FROM keyed_places)
WHERE key != '' GROUP BY key HAVING n_records >= 2 OR n_places >= 2
