-- uses: timed_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_ct) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_amount) - 1) // count(*) OVER ())::INT AS spending_score
FROM (SELECT user_id, (DATE '2024-03-07' - max(created)::DATE)::INT AS recency_days,
             count(*) AS order_ct, coalesce(sum(total_amount), 0)::DECIMAL(26, 2) AS order_amount
      FROM timed_orders
      WHERE is_first AND created IS NOT NULL AND user_id IS NOT NULL
      GROUP BY user_id)
