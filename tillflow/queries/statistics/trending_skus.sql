-- uses: dated_pages
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 1 HOUR)::VARCHAR AS edt,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, sku_id))::INT AS rank_no,
       sku_id, count(*) AS click_ct
FROM (SELECT clicked_sku AS sku_id,
             time_bucket(INTERVAL 10 MINUTE, window_start)
                 - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start
      FROM dated_pages
      WHERE clicked_sku IS NOT NULL)
GROUP BY window_start, sku_id
QUALIFY rank_no <= 3
