-- uses: shop_changes
SELECT id AS order_id, first(status ORDER BY seq DESC) AS current_status, count(*) AS change_ct,
       min(at_ms) FILTER (status = '1001') AS unpaid_ms,
       min(at_ms) FILTER (status = '1002') AS paid_ms,
       min(at_ms) FILTER (status = '1003') AS cancelled_ms,
       min(at_ms) FILTER (status = '1004') AS finished_ms,
       min(at_ms) FILTER (status = '1005') AS refunding_ms,
       min(at_ms) FILTER (status = '1006') AS refunded_ms
FROM (SELECT id, seq, commit_us // 1000 AS at_ms, new_doc ->> 'order_status' AS status
      FROM shop_changes
      WHERE table_name = 'order_info' AND op <> 'd' AND id IS NOT NULL)
GROUP BY id
