SELECT source, outcome, count(*) AS n, count(DISTINCT entry_id) AS n_entries,
    count(DISTINCT owner) AS n_already_stored
FROM validate_dumps
LEFT JOIN (SELECT DISTINCT table_name, owner FROM stored_rows)
    ON table_name = source || '_meta' AND owner = entry_id
GROUP BY ALL
