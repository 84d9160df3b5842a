-- uses: order_wide, timed_payments
SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time,
       p.callback_time,
       w.* EXCLUDE (expire_time, operate_time, create_date, create_hour)
           REPLACE (p.user_id AS user_id, p.total_amount AS total_amount)
           RENAME (create_time AS order_create_time)
FROM timed_payments p
JOIN order_wide w
  ON w.order_id = p.order_id
 AND TRY_CAST(w.create_time AS TIMESTAMP)
     BETWEEN p.paid_at - INTERVAL 15 MINUTE AND p.paid_at + INTERVAL 5 SECOND
