-- uses: timed_orders, timed_payments, timed_actions
WITH movements AS (
    SELECT created, id AS order_id, user_id, total_amount AS ordered,
           created::DATE = min(created::DATE) OVER (PARTITION BY user_id) AS is_new
    FROM timed_orders
    WHERE is_first
    UNION ALL BY NAME
    SELECT created, total_amount AS paid FROM timed_payments WHERE is_first
    UNION ALL BY NAME
    SELECT created, refund_amount AS refunded
    FROM (SELECT DISTINCT * FROM timed_actions WHERE kind = 'refund')
)
SELECT *, (sum(order_amount) OVER (ORDER BY dt))::DECIMAL(26, 2) AS running_order_amount
FROM (SELECT strftime(created, '%Y-%m-%d') AS dt, count(order_id) AS order_ct,
             count(DISTINCT user_id) AS buyer_ct,
             count(DISTINCT user_id) FILTER (is_new) AS new_buyer_ct,
             coalesce(sum(ordered), 0)::DECIMAL(26, 2) AS order_amount,
             coalesce(sum(paid), 0)::DECIMAL(26, 2) AS paid_amount,
             coalesce(sum(refunded), 0)::DECIMAL(26, 2) AS refund_amount
      FROM movements
      WHERE created IS NOT NULL
      GROUP BY 1)
