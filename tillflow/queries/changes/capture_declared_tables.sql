-- uses: shop_changes
WITH flagged AS (
    SELECT table_name, 'change' AS phase, seq, is_add, CASE WHEN is_add THEN new_doc ELSE old_doc END AS doc
    FROM shop_changes, (VALUES (true), (false)) AS sides(is_add)
    WHERE (table_name = 'order_info' OR table_name = 'sku_info' AND follows_snapshot)
      AND CASE WHEN is_add THEN op <> 'd' ELSE op IN ('u', 'd') END
    UNION ALL
    SELECT 'sku_info', 'snapshot', 0, true, to_json(sku_info) FROM sku_info
), sided AS (
    SELECT *, CASE table_name WHEN 'sku_info' THEN doc END AS sku,
           CASE table_name WHEN 'order_info' THEN doc END AS placed
    FROM flagged
)
SELECT table_name, phase, seq, is_add,
       TRY_CAST(regexp_extract(doc ->> 'id', '^-?\d{1,18}$') AS BIGINT) AS id,
       sku ->> 'sku_name' AS sku_name,
       TRY_CAST(regexp_extract(sku ->> 'price', '^-?\d{1,14}(\.\d\d?)?$') AS DECIMAL(16, 2)) AS price,
       TRY_CAST(regexp_extract(sku ->> 'tm_id', '^-?\d{1,18}$') AS BIGINT) AS tm_id,
       placed ->> 'order_status' AS order_status,
       TRY_CAST(regexp_extract(placed ->> 'total_amount', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS total_amount,
       TRY_CAST(regexp_extract(placed ->> 'out_trade_no', '^-?\d{1,18}$') AS BIGINT) AS out_trade_no
FROM sided
WHERE id IS NOT NULL
