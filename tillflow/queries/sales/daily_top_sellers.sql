-- uses: order_wide
WITH members AS (
    SELECT dt, board, member_id, member_name, day_amount, count(DISTINCT order_id) AS order_ct,
           coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount
    FROM (SELECT create_date AS dt, order_id, split_total_amount, day_amount,
                 unnest(['sku', 'spu', 'trademark', 'category', 'province']) AS board,
                 unnest([sku_id, spu_id, tm_id, category3_id, province_id]) AS member_id,
                 unnest([CASE WHEN sku_id IN (SELECT id FROM sku_info) THEN sku_name END,
                         spu_name, tm_name, category3_name, province_name]) AS member_name
          FROM (SELECT *, sum(split_total_amount) OVER (PARTITION BY create_date) AS day_amount
                FROM order_wide))
    WHERE member_id IS NOT NULL
    GROUP BY ALL
)
SELECT dt, board,
       (row_number() OVER (PARTITION BY dt, board ORDER BY order_amount DESC, member_id))::INT AS rank_no,
       member_id, member_name, order_amount, order_ct,
       order_amount::DOUBLE / nullif(day_amount, 0)::DOUBLE AS day_share
FROM members
QUALIFY rank_no <= 10
