WITH cited AS MATERIALIZED (
    SELECT citation.id, gaz_id, gnd_id, KEY(pref_title) AS key,
        replace(string_split(rtrim(regexp_replace(gnd_id, '\s', '', 'g'), '/'), '/')[-1], 'x', 'X')
            AS tidied
    FROM resolve_cited_identifiers AS citation LEFT JOIN gaz_meta USING (gaz_id)
    WHERE status = 'unknown' AND tidied != ''
), record AS MATERIALIZED (SELECT dnb_id, KEY(pref_name) AS key FROM dnb_meta)
SELECT DISTINCT ON (id) id, gaz_id, gnd_id, if(tidied = dnb_id, 'format', 'typo') AS repair, dnb_id,
    SCORE(record.key, cited.key) AS jarow
FROM cited JOIN record ON list_has_any(
    [left(tidied, n) || substr(tidied, n + 2) FOR n IN range(length(tidied) + 1)],
    [left(dnb_id, n) || substr(dnb_id, n + 2) FOR n IN range(length(dnb_id) + 1)])
WHERE repair = 'format' OR jarow >= 0.8
ORDER BY repair, jarow DESC, dnb_id
