-- uses: basket_items
WITH RECURSIVE everything AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_items
), holders AS (
    SELECT [sku_id] AS items, order_id
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY sku_id) >= (SELECT greatest(3, n / 1000) FROM everything)
    UNION ALL
    SELECT list_append(h.items, i.sku_id), h.order_id
    FROM holders h
    JOIN basket_items i ON i.order_id = h.order_id AND i.sku_id > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, i.sku_id)
            >= (SELECT greatest(3, n / 1000) FROM everything)
)
SELECT array_to_string(items, ',') AS sku_ids, len(items)::INT AS set_size, count(*) AS basket_ct,
       count(*) / (SELECT n FROM everything) AS support
FROM holders
GROUP BY items
