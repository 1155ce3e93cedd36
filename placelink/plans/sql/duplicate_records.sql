WITH RECURSIVE joined AS (
    SELECT x.dnb_id AS a, y.dnb_id AS b FROM dnb_meta AS x, dnb_meta AS y
    WHERE x.owl_geonames = y.owl_geonames OR nullif(x.owl_loc, '') = y.owl_loc
       OR nullif(x.owl_viaf, '') = y.owl_viaf OR nullif(x.owl_wikidata, '') = y.owl_wikidata
), reached(dnb_id, a) AS (
    SELECT dnb_id, dnb_id FROM dnb_meta UNION SELECT dnb_id, b FROM reached JOIN joined USING (a)
)
SELECT dnb_id, pref_name, min(a) AS first_id, count(*) AS n_records
FROM reached JOIN first_records USING (dnb_id) GROUP BY ALL HAVING n_records > 1
