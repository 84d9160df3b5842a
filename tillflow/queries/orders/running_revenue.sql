-- uses: timed_orders
SELECT left(create_time, 10) AS dt, province_id, count(*) AS order_ct,
       count(DISTINCT user_id) AS buyer_ct,
       coalesce(sum(total_amount), 0)::DECIMAL(26, 2) AS order_amount,
       max(create_time) AS last_order_time
FROM timed_orders
WHERE is_first AND created IS NOT NULL
GROUP BY ALL
