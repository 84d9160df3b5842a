-- uses: shop_changes
SELECT seq, 'shop' AS database_name, table_name, change_type,
       coalesce(array_to_string([f.name || '=' || f.text FOR f IN old_fields], '|'),
                '') AS before_fields,
       coalesce(array_to_string([f.name || '=' || f.text FOR f IN new_fields], '|'),
                '') AS after_fields
FROM shop_changes
