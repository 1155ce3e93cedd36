SELECT dnb_id, gaz_id, max(score) AS jarow, count(*) AS n_key_pairs FROM (
    SELECT dnb_id, gaz_id, SCORE(r.key, p.key) AS score
    FROM (SELECT DISTINCT dnb_id, key FROM record_name_keys) AS r,
         (SELECT DISTINCT gaz_id, key FROM place_name_keys) AS p
) WHERE score >= 0.9 GROUP BY ALL
