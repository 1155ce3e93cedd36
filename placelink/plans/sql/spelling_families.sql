WITH RECURSIVE counted AS MATERIALIZED (
    SELECT name_key, count(*) AS n_rows FROM normalize_names
    WHERE table_name LIKE '%meta' AND name_key != '' GROUP BY ALL
), joined AS MATERIALIZED (
    SELECT x.name_key AS a, y.name_key AS b FROM counted AS x, counted AS y
    WHERE SCORE(x.name_key, y.name_key) >= 0.95
), reached(name_key, a) AS (
    SELECT name_key, name_key FROM counted UNION SELECT name_key, b FROM reached JOIN joined USING (a)
)
SELECT own.name_key, own.n_rows, first(a ORDER BY kin.n_rows DESC, a) AS standard_key, count(*) AS family_size
FROM reached JOIN counted AS own USING (name_key) JOIN counted AS kin ON kin.name_key = a GROUP BY ALL
