-- Each pair of order row and line whose times differ by five seconds at most.
-- uses: timed_orders, timed_lines
SELECT o.* EXCLUDE (seq, id, ingest_time, is_first), o.seq AS order_seq,
       left(o.create_time, 10) AS create_date,
       l.seq AS line_seq, l.id AS detail_id, l.order_id, l.sku_id, l.sku_name, l.sku_num,
       l.order_price, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount
FROM timed_orders o
JOIN timed_lines l ON o.id = l.order_id AND abs(epoch(o.created) - epoch(l.created)) <= 5
