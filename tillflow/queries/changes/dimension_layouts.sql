-- The accepted rule that creates each dimension table.
SELECT seq, sink_table, coalesce(sink_pk, 'id') AS key_column,
       coalesce(sink_extend, '') AS table_options,
       [trim(listed, ' ') FOR listed IN string_split(sink_columns, ',')] AS column_names
FROM rule_changes
WHERE op <> 'd' AND sink_type = 'hbase'
  AND regexp_full_match(sink_table, '[a-z][a-z0-9_]*')
  AND regexp_full_match(sink_columns || ',', '( *[a-z][a-z0-9_]* *,)+')
  AND list_unique(column_names) = len(column_names)
  AND list_contains(column_names, key_column)
QUALIFY seq = min(seq) OVER (PARTITION BY sink_table)
