-- Every change but the deletes, with its route and the fields that its rule keeps.
-- uses: shop_changes
SELECT c.seq, c.commit_us, c.table_name, c.change_type, r.sink_table,
       CASE WHEN r.seq IS NULL THEN 'unmatched'
            WHEN r.sink_table IS NULL OR r.sink_columns IS NULL THEN 'dropped'
            WHEN r.sink_type = 'kafka' THEN 'fact'
            WHEN r.sink_type = 'hbase' THEN 'dimension'
            ELSE 'dropped' END AS route,
       [f FOR f IN c.new_fields IF list_contains(string_split(r.sink_columns, ','), f.name)] AS kept,
       map_from_entries(kept) AS field
FROM shop_changes c
LEFT JOIN (SELECT * FROM rule_changes WHERE op <> 'd') r
       ON r.source_table = c.table_name AND r.operate_type = c.change_type AND r.seq < c.seq
WHERE c.op <> 'd'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY r.seq DESC) = 1
