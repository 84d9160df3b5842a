-- uses: sold_lines
WITH lookups AS (
    SELECT order_id, split_total_amount,
           unnest(['user_info', 'base_province', 'sku_info']) AS dim_table,
           unnest([user_id, province_id, sku_id]) AS id
    FROM sold_lines
    UNION ALL
    SELECT order_id, split_total_amount, unnest(['spu_info', 'base_trademark', 'base_category3']),
           unnest([spu_id, tm_id, category3_id])
    FROM sold_lines
    JOIN sku_info ON id = sku_id
), known AS (
    SELECT dim_table, id FROM base_dims WHERE dim_table NOT IN ('user_info', 'sku_info')
    UNION ALL SELECT 'user_info', id FROM user_info
    UNION ALL SELECT 'sku_info', id FROM sku_info
)
SELECT dim_table, id AS missing_id, count(*) AS row_ct, count(DISTINCT order_id) AS order_ct,
       coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS amount
FROM lookups
ANTI JOIN known USING (dim_table, id)
GROUP BY ALL
