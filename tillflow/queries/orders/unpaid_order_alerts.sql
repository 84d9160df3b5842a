-- uses: timed_orders, timed_payments
SELECT seq, id AS order_id, user_id, total_amount, create_time
FROM timed_orders o
WHERE order_status = '1001' AND created IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM timed_payments p
                  WHERE p.order_id = o.id
                    AND p.paid_at BETWEEN o.created - INTERVAL 5 SECOND
                                      AND o.created + INTERVAL 15 MINUTE)
