-- uses: sold_lines
SELECT create_date AS dt,
       (3 - grouping(category3_id) - grouping(tm_id) - grouping(spu_id))::INT AS level_no,
       category3_id, tm_id, spu_id, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
       coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount,
       count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS buyer_ct
FROM sold_lines
LEFT JOIN sku_info ON id = sku_id
GROUP BY create_date, ROLLUP (category3_id, tm_id, spu_id)
