-- uses: shop_changes
SELECT table_name, id, seq AS last_seq,
       coalesce(array_to_string([f.name || '=' || f.text FOR f IN new_fields], '|'),
                '') AS row_fields
FROM shop_changes
WHERE id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY table_name, id) AND op <> 'd'
