-- Every name without case, outer spaces and qualifier.
SELECT table_name, id, trim(translate(regexp_extract(name_key, '^[^(<,]*'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS key
FROM normalize_names
