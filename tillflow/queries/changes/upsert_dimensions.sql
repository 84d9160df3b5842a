-- uses: routed_changes, dimension_layouts
SELECT sink_table, row_key, column_name,
       arg_max(field[column_name], seq) FILTER (field[column_name] IS NOT NULL) AS column_value
FROM (SELECT c.seq, c.sink_table, c.field, c.field[t.key_column] AS row_key,
             unnest(t.column_names) AS column_name
      FROM routed_changes c
      JOIN dimension_layouts t ON t.sink_table = c.sink_table AND t.seq < c.seq
      WHERE c.route = 'dimension' AND list_has_all(t.column_names, map_keys(c.field)))
WHERE row_key IS NOT NULL
GROUP BY ALL
