SELECT source, position, (position - 1) // 2000 + 1 AS page,
    '<tr><td>' || array_to_string(
        [coalesce(cell, 'None').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') FOR cell IN cells],
        '</td><td>') || '</td></tr>' AS html
FROM (SELECT 'dnb' AS source, row_number() OVER (ORDER BY dnb_id, id) AS position, [dnb_id, pref_name, owl_gnd] AS cells
      FROM dnb_meta
      UNION ALL
      SELECT 'gaz', row_number() OVER (ORDER BY gaz_id, id), [gaz_id::VARCHAR, pref_title, pref_lang] FROM gaz_meta)
