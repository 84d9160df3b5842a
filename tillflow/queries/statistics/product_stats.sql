-- uses: product_events
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       sku_id, s.sku_name,
       TRY_CAST(regexp_extract(s.price, '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS sku_price,
       s.spu_id, f.dim_name AS spu_name, s.tm_id, t.dim_name AS tm_name,
       s.category3_id, c.dim_name AS category3_name,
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
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, created) AS window_start FROM product_events)
LEFT JOIN sku_info s ON s.id = sku_id
LEFT JOIN base_dims f ON f.dim_table = 'spu_info' AND f.id = s.spu_id
LEFT JOIN base_dims t ON t.dim_table = 'base_trademark' AND t.id = s.tm_id
LEFT JOIN base_dims c ON c.dim_table = 'base_category3' AND c.id = s.category3_id
GROUP BY ALL
