SELECT table_name, coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY seq, pos) AS id,
    gaz_id, value, lang
FROM delivered_place_rows
LEFT JOIN (SELECT table_name, max(id) AS last_id FROM stored_rows GROUP BY ALL) USING (table_name)
