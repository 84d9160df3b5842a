-- Everything that happens to a product, one row per event at its local time.
-- uses: dated_pages, impressions, timed_actions, sold_lines, timed_payments
SELECT *
FROM (
    SELECT 'click' AS kind, clicked_sku AS sku_id, epoch_ms(ts + 28800000) AS created
    FROM dated_pages
    UNION ALL BY NAME
    SELECT 'display' AS kind, sku_id, epoch_ms(ts + 28800000) AS created FROM impressions
    UNION ALL BY NAME
    SELECT kind, sku_id, created, order_id, refund_amount AS amount, appraise
    FROM timed_actions
    WHERE kind IN ('favor', 'cart', 'refund', 'comment')
    UNION ALL BY NAME
    SELECT 'order' AS kind, sku_id, created, order_id, split_total_amount AS amount, sku_num
    FROM sold_lines
    UNION ALL BY NAME
    SELECT 'payment' AS kind, s.sku_id, p.created, s.order_id, s.split_total_amount AS amount
    FROM sold_lines s
    JOIN timed_payments p
      ON p.order_id = s.order_id
     AND s.created BETWEEN p.paid_at - INTERVAL 15 MINUTE AND p.paid_at + INTERVAL 5 SECOND
)
WHERE sku_id IS NOT NULL AND created IS NOT NULL
