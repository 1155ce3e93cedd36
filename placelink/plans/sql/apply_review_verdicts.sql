WITH votes AS MATERIALIZED (
    SELECT gaz_id, dnb_id AS gnd_id, count(DISTINCT pair_id) FILTER (verdict) AS n_true,
        count(DISTINCT pair_id) FILTER (NOT verdict) AS n_false
    FROM candidate_pairs GROUP BY ALL
)
SELECT id, gaz_id, gnd_id, if(n_true < n_false, 'removed', 'kept') AS action,
    coalesce(n_true, 0) AS n_true, coalesce(n_false, 0) AS n_false
FROM gaz_ident_gnd LEFT JOIN votes USING (gaz_id, gnd_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM gaz_ident_gnd) + row_number() OVER (ORDER BY gaz_id, gnd_id),
    gaz_id, gnd_id, 'added', n_true, n_false
FROM votes ANTI JOIN gaz_ident_gnd USING (gaz_id, gnd_id)
WHERE n_true > n_false AND gaz_id IN (SELECT gaz_id FROM gaz_meta) AND gnd_id IN (SELECT dnb_id FROM dnb_meta)
