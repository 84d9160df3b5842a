-- uses: shop_changes, dimension_layouts, upsert_dimensions
WITH current_rows AS (
    SELECT table_name, seq, map_from_entries(new_fields) AS field
    FROM shop_changes
    WHERE id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY table_name, id) AND op <> 'd'
), source_rows AS (
    SELECT t.sink_table, c.field[t.key_column] AS row_key, c.field
    FROM dimension_layouts t
    JOIN rule_changes r USING (seq, sink_table)
    JOIN current_rows c ON c.table_name = r.source_table
    WHERE row_key IS NOT NULL
    QUALIFY c.seq = max(c.seq) OVER (PARTITION BY t.sink_table, row_key)
)
SELECT sink_table, row_key, column_name, 'stale_value' AS problem,
       column_value AS stored_value, field[column_name] AS source_value
FROM upsert_dimensions JOIN source_rows USING (sink_table, row_key)
WHERE stored_value IS DISTINCT FROM source_value
UNION ALL
SELECT sink_table, row_key, NULL, 'missing_row', NULL, NULL
FROM source_rows ANTI JOIN upsert_dimensions USING (sink_table, row_key)
UNION ALL
SELECT DISTINCT sink_table, row_key, NULL, 'extra_row', NULL, NULL
FROM upsert_dimensions ANTI JOIN source_rows USING (sink_table, row_key)
