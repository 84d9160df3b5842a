-- The page log with each row's local time, day, 10-second window and meaning.
SELECT *,
       CAST(CAST(epoch_ms(ts + 28800000) AS DATE) AS VARCHAR) AS dt,
       time_bucket(INTERVAL 10 SECOND, epoch_ms(ts + 28800000)) AS window_start,
       coalesce(last_page_id, '') = '' AS is_entry,
       CASE WHEN page_id = 'good_detail' AND item_type = 'sku_id'
            THEN TRY_CAST(regexp_extract(item, '^-?\d{1,18}$') AS BIGINT) END AS clicked_sku
FROM page_log
