WITH predicted AS (
    SELECT jarow, (dnb_id, gaz_id) IN (SELECT (dnb_id, gaz_id) FROM known_links) AS correct
    FROM name_candidates SEMI JOIN known_links USING (gaz_id)
), counted AS (
    SELECT range::INTEGER AS threshold_pct, count(jarow) AS n_predicted, count(*) FILTER (correct) AS n_correct,
        (SELECT count(*) FROM known_links) AS n_known
    FROM range(80, 101) LEFT JOIN predicted ON jarow >= range / 100 GROUP BY range
)
SELECT *, n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_known, 0) AS recall,
    2 * n_correct / nullif(n_predicted + n_known, 0) AS f1
FROM counted
