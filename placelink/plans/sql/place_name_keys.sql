-- The distinct preferred and alternative names of each place, with their keys.
SELECT gaz_id, name, KEY(name) AS key FROM (
    SELECT gaz_id, pref_title AS name FROM gaz_meta
    UNION SELECT gaz_id, title FROM gaz_name SEMI JOIN gaz_meta USING (gaz_id)
)
