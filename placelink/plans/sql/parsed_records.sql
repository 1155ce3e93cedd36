-- Every element of dnb_dump with its outcome and values.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw) THEN if(json_type(raw) = 'OBJECT', raw, NULL) END AS object
    FROM dnb_dump
), fields AS (
    SELECT *, object ->> '$."@id"' AS uri,
        object ->> '$."http://vocab.example/owl#sameAs"[*]."@id"' AS same_as,
        object ->> '$."https://authority.example/terms#preferredNameForThePlaceOrGeographicName"[0]."@value"' AS pref_name,
        object ->> '$."https://authority.example/terms#variantNameForThePlaceOrGeographicName"[*]."@value"' AS variants,
        object ->> '$."https://authority.example/terms#oldAuthorityNumber"[*]."@value"' AS numbers
    FROM objects
)
SELECT seq, modified_at,
    CASE WHEN object IS NULL THEN 'malformed'
         WHEN coalesce(uri, '') = '' THEN 'no_id'
         WHEN uri LIKE 'https://authority.example/gnd/%' AND uri NOT LIKE '%/about' THEN 'accepted'
         ELSE 'ignored' END AS outcome,
    if(outcome = 'accepted', uri[31:], NULL) AS dnb_id,
    pref_name,
    try_cast(regexp_extract([u[26:] FOR u IN same_as IF u LIKE 'https://geonames.example/%'][-1],
        '^([0-9]+)/?$', 1) AS BIGINT) AS owl_geonames,
    [u[31:] FOR u IN same_as IF u LIKE 'https://authority.example/gnd/%'][-1] AS owl_gnd,
    [u[31:] FOR u IN same_as IF u LIKE 'http://loc.example/rwo/agents/%'][-1] AS owl_loc,
    [u[26:] FOR u IN same_as IF u LIKE 'http://viaf.example/viaf/%'][-1] AS owl_viaf,
    [u[32:] FOR u IN same_as IF u LIKE 'http://wikidata.example/entity/%'][-1] AS owl_wikidata,
    [v FOR v IN variants IF v != ''] AS var_names,
    [v FOR v IN numbers IF v != ''] AS old_numbers
FROM fields
