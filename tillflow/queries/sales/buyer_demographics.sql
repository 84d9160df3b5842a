-- uses: order_wide
SELECT *, order_amount::DOUBLE
          / nullif(sum(order_amount) OVER (PARTITION BY category3_id), 0)::DOUBLE AS category_share
FROM (SELECT category3_id, user_gender,
             CASE WHEN user_age >= 0 THEN user_age // 10 * 10 END AS age_band,
             count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
             coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount,
             sum(coalesce(split_activity_amount, 0)
                 + coalesce(split_coupon_amount, 0))::DECIMAL(26, 2) AS discount_amount
      FROM order_wide
      GROUP BY ALL)
