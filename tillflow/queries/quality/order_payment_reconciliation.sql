-- uses: timed_orders, timed_payments
SELECT coalesce(o.id, p.order_id) AS order_id,
       CASE WHEN count(o.id) = 0 THEN 'no_order'
            WHEN count(p.id) = 0 THEN 'unpaid'
            WHEN bool_or(p.paid_at BETWEEN o.created - INTERVAL 5 SECOND
                                       AND o.created + INTERVAL 15 MINUTE) THEN 'paid'
            ELSE 'paid_outside' END AS pay_state,
       count(p.id) AS payment_ct, max(o.total_amount) AS order_amount,
       coalesce(sum(p.total_amount), 0)::DECIMAL(26, 2) AS paid_amount,
       (paid_amount - order_amount)::DECIMAL(26, 2) AS difference
FROM (SELECT * FROM timed_orders WHERE is_first) o
FULL JOIN (SELECT * FROM timed_payments WHERE is_first AND order_id IS NOT NULL) p
       ON p.order_id = o.id
GROUP BY 1
