-- uses: product_events
SELECT sku_id, count(*) FILTER (kind = 'display') AS display_ct,
       count(*) FILTER (kind = 'click') AS click_ct, count(*) FILTER (kind = 'cart') AS cart_ct,
       count(DISTINCT order_id) FILTER (kind = 'order') AS order_ct,
       count(DISTINCT order_id) FILTER (kind = 'payment') AS paid_order_ct,
       click_ct / nullif(display_ct, 0) AS click_rate, cart_ct / nullif(click_ct, 0) AS cart_rate,
       order_ct / nullif(click_ct, 0) AS order_rate, paid_order_ct / nullif(order_ct, 0) AS paid_rate
FROM product_events
WHERE kind IN ('display', 'click', 'cart', 'order', 'payment')
GROUP BY sku_id
