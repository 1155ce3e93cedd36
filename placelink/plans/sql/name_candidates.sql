-- The distinct record and place behind the preferred-name matches, with their best score.
SELECT dnb_id, gaz_id, max(jarow) AS jarow
FROM match_preferred_names JOIN dnb_meta AS r ON r.id = dnb_meta_id JOIN gaz_meta AS p ON p.id = gaz_meta_id
GROUP BY ALL
