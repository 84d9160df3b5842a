-- uses: price_changes, timed_lines
SELECT l.seq, l.sku_id, l.create_time, l.order_price,
       CASE WHEN c.is_live THEN c.price
            WHEN c.seq IS NULL
            THEN TRY_CAST(regexp_extract(s.price, '^-?\d{1,14}(\.\d\d?)?$')
                          AS DECIMAL(16, 2)) END AS list_price,
       CASE WHEN c.is_live THEN 'change' WHEN NOT c.is_live THEN 'deleted'
            WHEN s.id IS NOT NULL THEN 'snapshot' ELSE 'unknown' END AS price_source
FROM timed_lines l
LEFT JOIN sku_info s ON s.id = l.sku_id
LEFT JOIN price_changes c
       ON c.sku_id = l.sku_id AND c.commit_us <= epoch_us(l.created - INTERVAL 8 HOUR)
WHERE l.created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY c.seq DESC) = 1
