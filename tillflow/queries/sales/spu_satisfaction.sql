-- uses: timed_lines
WITH events AS (
    SELECT 'line' AS kind, sku_id, order_id, split_total_amount AS sold FROM timed_lines WHERE is_first
    UNION ALL BY NAME
    SELECT kind, sku_id, order_id, CASE kind WHEN 'refund' THEN refund_amount END AS refunded, appraise
    FROM (SELECT DISTINCT * FROM product_actions WHERE kind IN ('refund', 'comment'))
)
SELECT s.spu_id, f.dim_name AS spu_name, count(DISTINCT order_id) FILTER (kind = 'line') AS order_ct,
       coalesce(sum(sold), 0)::DECIMAL(26, 2) AS order_amount,
       count(DISTINCT order_id) FILTER (kind = 'refund') AS refund_order_ct,
       coalesce(sum(refunded), 0)::DECIMAL(26, 2) AS refund_amount,
       count(*) FILTER (kind = 'comment') AS comment_ct,
       count(*) FILTER (kind = 'comment' AND appraise = '1201') AS good_comment_ct,
       refund_order_ct / nullif(order_ct, 0) AS refund_rate,
       good_comment_ct / nullif(comment_ct, 0) AS good_rate
FROM events
JOIN sku_info s ON s.id = sku_id AND s.spu_id IS NOT NULL
LEFT JOIN base_dims f ON f.dim_table = 'spu_info' AND f.id = s.spu_id
GROUP BY 1, 2
