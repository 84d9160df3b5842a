-- Routed orders joined to routed lines.
-- uses: routed_changes
WITH facts AS (
    SELECT sink_table,
           TRY_CAST(regexp_extract(field['id'], '^-?\d{1,18}$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(field['order_id'], '^-?\d{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(field['province_id'], '^-?\d{1,18}$')
                    AS BIGINT) AS province_id,
           TRY_CAST(regexp_extract(field['sku_id'], '^-?\d{1,18}$') AS BIGINT) AS sku_id,
           TRY_CAST(regexp_extract(field['sku_num'], '^-?\d{1,18}$') AS BIGINT) AS sku_num,
           TRY_CAST(regexp_extract(field['split_total_amount'], '^-?\d{1,14}(\.\d\d?)?$')
                    AS DECIMAL(16, 2)) AS split_total_amount,
           try_strptime(regexp_extract(field['create_time'], '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                        '%Y-%m-%d %H:%M:%S') AS created
    FROM routed_changes
    WHERE route = 'fact'
)
SELECT l.order_id, o.province_id, o.created, l.sku_id, l.sku_num, l.split_total_amount
FROM facts o
JOIN facts l ON o.id = l.order_id AND abs(epoch(o.created) - epoch(l.created)) <= 5
WHERE o.sink_table = 'dwd_order_info' AND l.sink_table = 'dwd_order_detail'
