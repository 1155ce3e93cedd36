-- The similarity of the keys $1 and $2. DuckDB compares bytes, so in keys beyond ASCII each
-- character is first replaced by a one-byte stand-in.
round(CASE WHEN strlen($1 || $2) = length($1 || $2) THEN jaro_winkler_similarity($1, $2)
    ELSE list_transform([list_intersect(string_split($1, ''), string_split($2, ''))], lambda shared:
        jaro_winkler_similarity(
            array_to_string([chr(coalesce(list_position(shared, c) + 2, 1)) FOR c IN string_split($1, '')], ''),
            array_to_string([chr(coalesce(list_position(shared, c) + 2, 2)) FOR c IN string_split($2, '')], '')
        ))[1] END, 9)
