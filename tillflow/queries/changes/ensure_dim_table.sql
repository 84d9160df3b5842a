-- uses: dimension_layouts
SELECT sink_table, column_name, list_position(column_names, column_name)::INT AS pos,
       'string' AS column_type, column_name = key_column AS is_key, table_options
FROM (SELECT *, unnest(column_names) AS column_name FROM dimension_layouts)
