WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id, row_number() OVER () AS page_row,
        split_part(split_part(if(url LIKE '%://%', url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS address
    FROM pages
), located AS (
    SELECT page_id, page_row,
        translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        address[length(host) + 1:] AS path
    FROM addresses
)
SELECT DISTINCT ON (page_row) page_id, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
ORDER BY length(rule) DESC
