-- uses: basket_items
WITH holding AS (
    SELECT sku_id, count(*) AS basket_ct FROM basket_items GROUP BY sku_id
), pairs AS (
    SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS pair_ct
    FROM basket_items a
    JOIN basket_items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
    GROUP BY ALL
    HAVING pair_ct >= 2
)
SELECT p.sku_id,
       (row_number() OVER (PARTITION BY p.sku_id ORDER BY pair_ct DESC, other_sku_id))::INT AS rank_no,
       other_sku_id, pair_ct, pair_ct / own.basket_ct AS confidence,
       confidence / (other.basket_ct / (SELECT count(DISTINCT order_id) FROM basket_items)) AS lift
FROM pairs p
JOIN holding own ON own.sku_id = p.sku_id
JOIN holding other ON other.sku_id = p.other_sku_id
QUALIFY rank_no <= 5
