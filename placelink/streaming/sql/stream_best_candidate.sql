WITH scored AS (SELECT * FROM keyed_proposals JOIN score_pairs USING (pair_id))
SELECT * FROM (SELECT dnb_id, count(*) AS n_pairs, count(*) FILTER (jarow >= 0.8) AS n_matches FROM scored GROUP BY ALL)
LEFT JOIN (
    SELECT DISTINCT ON (dnb_id) dnb_id, pair_id, gaz_id, jarow FROM scored
    WHERE jarow >= 0.8 ORDER BY jarow DESC, gaz_id, pair_id
) USING (dnb_id)
