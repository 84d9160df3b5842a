-- uses: timed_orders, timed_lines, timed_payments
WITH events AS (
    SELECT 'page_log' AS table_name, [1000, 2000, 11000] AS delays, seq, ts + 28800000 AS local_ms
    FROM page_log
    UNION ALL SELECT 'order_info', [0, 1000], seq, epoch_ms(created) FROM timed_orders
    UNION ALL SELECT 'order_detail', [0, 1000], seq, epoch_ms(created) FROM timed_lines
    UNION ALL SELECT 'payment_info', [0, 1000], seq, epoch_ms(created) FROM timed_payments
), fronted AS (
    SELECT *, max(local_ms) OVER (PARTITION BY table_name ORDER BY seq) AS front
    FROM events
    WHERE local_ms IS NOT NULL
)
SELECT table_name, delay_ms, strftime(epoch_ms(local_ms), '%Y-%m-%d') AS dt, count(*) AS row_ct,
       count(*) FILTER (local_ms < front - delay_ms) AS behind_ct,
       count(*) FILTER ((floor(local_ms / 10000) + 1) * 10000 <= front - delay_ms) AS closed_ct,
       max(front - local_ms) AS max_lag_ms
FROM (SELECT *, unnest(delays)::BIGINT AS delay_ms FROM fronted)
GROUP BY ALL
