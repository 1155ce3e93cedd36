WITH evidence AS (
    SELECT gaz_id, if(status = 'current', 1, 2) AS tier, dnb_id, NULL::DOUBLE AS jarow
    FROM resolve_cited_identifiers SEMI JOIN gaz_meta USING (gaz_id) WHERE dnb_id IS NOT NULL
    UNION SELECT gaz_id, 3, dnb_id, NULL FROM link_by_geonames
    UNION SELECT gaz_id, 4, dnb_id, NULL FROM link_by_name_sql WHERE pref_title != ''
    UNION SELECT gaz_id, 5, dnb_id, jarow FROM closest_records
    UNION SELECT gaz_id, 6, NULL, NULL FROM gaz_meta
)
SELECT gaz_id, ['identifier', 'old_number', 'geonames', 'exact_name', 'similar_name', 'none'][tier] AS method,
    min(dnb_id) AS dnb_id, count(dnb_id) AS n_records, max(jarow) AS jarow
FROM evidence GROUP BY gaz_id, tier QUALIFY tier = min(tier) OVER (PARTITION BY gaz_id)
