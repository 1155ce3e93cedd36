-- Every element of gaz_dump with its outcome and values.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN if(json_type(raw) = 'OBJECT', raw, NULL) END AS object
    FROM gaz_dump
), checked AS (
    SELECT *, object ->> 'gazId' AS id_text, CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN coalesce(id_text, '') = '' THEN 'no_id'
        WHEN json_type(object, 'gazId') != 'VARCHAR' AND try_cast(id_text AS DOUBLE) = 0 THEN 'no_id'
        WHEN regexp_full_match(id_text, '[0-9]+') AND try_cast(id_text AS BIGINT) >= 0 THEN 'accepted'
        ELSE 'bad_id' END AS outcome
    FROM objects
)
SELECT seq, modified_at, outcome, if(outcome = 'accepted', try_cast(id_text AS BIGINT), NULL) AS gaz_id,
    object ->> '$.prefName.title' AS pref_title, object ->> '$.prefName.language' AS pref_lang,
    from_json(object -> 'names', '[{"title": "VARCHAR", "language": "VARCHAR"}]') AS names,
    from_json(object -> 'identifiers', '[{"value": "VARCHAR", "context": "VARCHAR"}]') AS identifiers
FROM checked
