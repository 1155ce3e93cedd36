SELECT *, KEY(pref_title) AS key FROM gaz_meta
