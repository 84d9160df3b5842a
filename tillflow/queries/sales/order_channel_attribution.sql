-- uses: timed_orders, dated_pages
SELECT o.id AS order_id, o.user_id, o.total_amount, p.seq AS entry_seq, p.mid, p.ch,
       o.ts - p.ts AS lag_ms
FROM (SELECT *, epoch_ms(created) - 28800000 AS ts FROM timed_orders) o
LEFT JOIN dated_pages p
       ON p.is_entry AND p.uid = o.user_id::VARCHAR AND p.ts BETWEEN o.ts - 86400000 AND o.ts
WHERE o.is_first AND o.created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.ts DESC, p.seq DESC) = 1
