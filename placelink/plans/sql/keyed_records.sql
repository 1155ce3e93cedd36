SELECT *, KEY(pref_name) AS key FROM dnb_meta
