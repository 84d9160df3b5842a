-- uses: log_lines, routed_changes, routed_sales, overlaid_dimensions
WITH seen AS (
    SELECT 'click' AS kind, ts, doc -> '$.page' AS thing
    FROM log_lines
    WHERE verdict = 'page' AND (doc ->> '$.page.page_id') = 'good_detail'
    UNION ALL
    SELECT 'display', ts, unnest(doc -> '$.displays[*]') FROM log_lines WHERE verdict = 'page'
), facts AS (
    SELECT CASE sink_table WHEN 'dwd_favor_info' THEN 'favor' WHEN 'dwd_cart_info' THEN 'cart'
                           WHEN 'dwd_order_refund_info' THEN 'refund'
                           WHEN 'dwd_comment_info' THEN 'comment'
                           WHEN 'dwd_payment_info' THEN 'payment' END AS kind,
           TRY_CAST(regexp_extract(field['sku_id'], '^-?\d{1,18}$') AS BIGINT) AS sku_id,
           TRY_CAST(regexp_extract(field['order_id'], '^-?\d{1,18}$') AS BIGINT) AS order_id,
           TRY_CAST(regexp_extract(field['refund_amount'], '^-?\d{1,14}(\.\d\d?)?$')
                    AS DECIMAL(16, 2)) AS amount,
           try_strptime(regexp_extract(field['create_time'], '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                        '%Y-%m-%d %H:%M:%S') AS created,
           field['appraise'] AS appraise
    FROM routed_changes
    WHERE route = 'fact'
), events AS (
    SELECT kind, epoch_ms(ts + 28800000) AS created,
           TRY_CAST(regexp_extract(thing ->> 'item', '^-?\d{1,18}$') AS BIGINT) AS sku_id
    FROM seen
    WHERE (thing ->> 'item_type') = 'sku_id'
    UNION ALL BY NAME
    SELECT * FROM facts WHERE kind <> 'payment'
    UNION ALL BY NAME
    SELECT 'order' AS kind, sku_id, created, order_id, split_total_amount AS amount, sku_num
    FROM routed_sales
    UNION ALL BY NAME
    SELECT p.kind, s.sku_id, p.created, s.order_id, s.split_total_amount AS amount
    FROM routed_sales s
    JOIN facts p
      ON p.kind = 'payment' AND p.order_id = s.order_id
     AND s.created BETWEEN p.created - INTERVAL 15 MINUTE AND p.created + INTERVAL 5 SECOND
), products AS (
    SELECT id, field['sku_name'] AS sku_name,
           TRY_CAST(regexp_extract(field['price'], '^-?\d{1,14}(\.\d\d?)?$')
                    AS DECIMAL(16, 2)) AS sku_price,
           TRY_CAST(regexp_extract(field['spu_id'], '^-?\d{1,18}$') AS BIGINT) AS spu_id,
           TRY_CAST(regexp_extract(field['tm_id'], '^-?\d{1,18}$') AS BIGINT) AS tm_id,
           TRY_CAST(regexp_extract(field['category3_id'], '^-?\d{1,18}$')
                    AS BIGINT) AS category3_id
    FROM overlaid_dimensions
    WHERE sink_table = 'dim_sku_info'
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       sku_id, s.sku_name, s.sku_price, s.spu_id, f.field['spu_name'] AS spu_name,
       s.tm_id, t.field['tm_name'] AS tm_name, s.category3_id, c.field['name'] AS category3_name,
       count(*) FILTER (kind = 'display') AS display_ct,
       count(*) FILTER (kind = 'click') AS click_ct,
       count(*) FILTER (kind = 'favor') AS favor_ct,
       count(*) FILTER (kind = 'cart') AS cart_ct,
       coalesce(sum(sku_num), 0)::BIGINT AS order_sku_num,
       coalesce(sum(amount) FILTER (kind = 'order'), 0)::DECIMAL(26, 2) AS order_amount,
       count(DISTINCT order_id) FILTER (kind = 'order') AS order_ct,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(26, 2) AS payment_amount,
       count(DISTINCT order_id) FILTER (kind = 'payment') AS paid_order_ct,
       count(DISTINCT order_id) FILTER (kind = 'refund') AS refund_order_ct,
       coalesce(sum(amount) FILTER (kind = 'refund'), 0)::DECIMAL(26, 2) AS refund_amount,
       count(*) FILTER (kind = 'comment') AS comment_ct,
       count(*) FILTER (kind = 'comment' AND appraise = '1201') AS good_comment_ct,
       epoch_ms(min(created)) - 28800000 AS ts
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, created) AS window_start FROM events)
LEFT JOIN products s ON s.id = sku_id
LEFT JOIN overlaid_dimensions f ON f.sink_table = 'dim_spu_info' AND f.id = s.spu_id
LEFT JOIN overlaid_dimensions t ON t.sink_table = 'dim_base_trademark' AND t.id = s.tm_id
LEFT JOIN overlaid_dimensions c ON c.sink_table = 'dim_base_category3' AND c.id = s.category3_id
WHERE sku_id IS NOT NULL AND created IS NOT NULL
GROUP BY ALL
