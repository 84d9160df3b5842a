-- uses: sold_lines, aged_users
SELECT detail_id, order_id, sku_id, order_price, sku_num,
       CASE WHEN s.id IS NULL THEN w.sku_name ELSE s.sku_name END AS sku_name,
       province_id, order_status, user_id, total_amount, activity_reduce_amount,
       coupon_reduce_amount, original_total_amount, feight_fee,
       NULL::DECIMAL(16, 2) AS split_feight_fee, split_activity_amount, split_coupon_amount,
       split_total_amount, NULL::VARCHAR AS expire_time, w.create_time,
       NULL::VARCHAR AS operate_time, create_date, strftime(created, '%H') AS create_hour,
       p.dim_name AS province_name, p.area_code AS province_area_code,
       p.iso_code AS province_iso_code, p.iso_3166_2 AS province_3166_2_code,
       u.user_age, u.gender AS user_gender, s.spu_id, s.tm_id, s.category3_id,
       f.dim_name AS spu_name, t.dim_name AS tm_name, c.dim_name AS category3_name
FROM sold_lines w
LEFT JOIN aged_users u ON u.id = w.user_id
LEFT JOIN base_dims p ON p.dim_table = 'base_province' AND p.id = w.province_id
LEFT JOIN sku_info s ON s.id = w.sku_id
LEFT JOIN base_dims f ON f.dim_table = 'spu_info' AND f.id = s.spu_id
LEFT JOIN base_dims t ON t.dim_table = 'base_trademark' AND t.id = s.tm_id
LEFT JOIN base_dims c ON c.dim_table = 'base_category3' AND c.id = s.category3_id
