-- uses: routed_changes
SELECT seq, table_name, change_type, route,
       CASE WHEN route IN ('fact', 'dimension') THEN sink_table END AS sink_table,
       CASE WHEN route IN ('fact', 'dimension')
            THEN coalesce(array_to_string([f.name || '=' || f.text FOR f IN kept], '|'),
                          '') END AS kept_fields
FROM routed_changes
