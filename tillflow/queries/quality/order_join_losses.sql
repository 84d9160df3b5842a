-- uses: timed_orders, timed_lines
SELECT l.seq, l.id AS detail_id, l.order_id, l.split_total_amount,
       CASE WHEN count(o.id) = 0 THEN 'no_order'
            WHEN count(l.created) = 0 THEN 'bad_line_time'
            WHEN count(o.created) = 0 THEN 'bad_order_time'
            ELSE 'out_of_range' END AS reason,
       min(abs(date_diff('second', o.created, l.created))) AS gap_seconds
FROM timed_lines l
LEFT JOIN timed_orders o ON o.id = l.order_id
GROUP BY ALL
HAVING gap_seconds IS NULL OR gap_seconds > 5
