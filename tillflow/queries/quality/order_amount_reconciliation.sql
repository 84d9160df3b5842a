-- uses: timed_orders, timed_lines
SELECT order_id, total_amount, line_ct, line_amount,
       (total_amount - line_amount - coalesce(feight_fee, 0))::DECIMAL(26, 2) AS difference,
       CASE WHEN line_ct = 0 THEN 'no_lines' WHEN total_amount IS NULL THEN 'no_total'
            WHEN difference <> 0 THEN 'mismatch' END AS problem
FROM (SELECT o.id AS order_id, o.total_amount, o.feight_fee, count(l.id) AS line_ct,
             coalesce(sum(l.split_total_amount), 0)::DECIMAL(26, 2) AS line_amount
      FROM timed_orders o
      LEFT JOIN timed_lines l ON l.order_id = o.id AND l.is_first
      WHERE o.is_first
      GROUP BY ALL)
WHERE problem IS NOT NULL
