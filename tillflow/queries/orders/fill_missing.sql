-- uses: sold_lines
WITH newest AS (
    SELECT DISTINCT ON (detail_id) * FROM sold_lines ORDER BY order_seq DESC, line_seq DESC
), oldest AS (
    SELECT DISTINCT ON (detail_id) * FROM sold_lines ORDER BY order_seq, line_seq
)
SELECT detail_id, n.order_id, n.province_id,
       coalesce(n.order_status, o.order_status) AS order_status,
       coalesce(n.create_time, o.create_time) AS create_time,
       coalesce(n.create_date, o.create_date) AS create_date,
       coalesce(n.coupon_reduce_amount, o.coupon_reduce_amount) AS coupon_reduce_amount,
       coalesce(n.activity_reduce_amount, o.activity_reduce_amount) AS activity_reduce_amount,
       coalesce(n.original_total_amount, o.original_total_amount) AS original_total_amount,
       coalesce(n.feight_fee, o.feight_fee) AS feight_fee,
       coalesce(n.total_amount, o.total_amount) AS total_amount,
       coalesce(n.user_id, o.user_id) AS user_id,
       coalesce(n.sku_id, o.sku_id) AS sku_id,
       coalesce(n.sku_name, o.sku_name) AS sku_name,
       coalesce(n.order_price, o.order_price) AS order_price,
       coalesce(n.sku_num, o.sku_num) AS sku_num,
       n.split_activity_amount, n.split_coupon_amount, n.split_total_amount
FROM newest n
JOIN oldest o USING (detail_id)
