WITH r AS MATERIALIZED (SELECT dnb_id, KEY(pref_name) AS key FROM first_records),
p AS MATERIALIZED (SELECT gaz_id, KEY(pref_title) AS key FROM first_places),
pairs AS (
    SELECT r.key AS a, p.key AS b, link.gaz_id AS linked
    FROM r JOIN p ON true
    LEFT JOIN known_links AS link ON link.dnb_id = r.dnb_id AND link.gaz_id = p.gaz_id
    WHERE a != '' AND b != ''
), kept AS (
    SELECT linked, unnest(['all',
        if(left(a, 1) = left(b, 1), 'first_1', NULL), if(left(a, 2) = left(b, 2), 'first_2', NULL),
        if(left(a, 4) = left(b, 4), 'first_4', NULL), if(right(a, 3) = right(b, 3), 'last_3', NULL),
        if(length(a) = length(b), 'length', NULL)]) AS rule
    FROM pairs
)
SELECT rule, count(kept.rule) AS n_pairs, count(linked) AS n_links,
    n_links / (SELECT nullif(count(linked), 0) FROM pairs) AS link_recall
FROM (SELECT unnest(['all', 'first_1', 'first_2', 'first_4', 'last_3', 'length']) AS rule)
LEFT JOIN kept USING (rule) GROUP BY rule
