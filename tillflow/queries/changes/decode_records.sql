-- uses: shop_changes
SELECT seq, id,
       TRY_CAST(regexp_extract(new_doc ->> 'province_id', '^-?\d{1,18}$')
                AS BIGINT) AS province_id,
       new_doc ->> 'order_status' AS order_status,
       TRY_CAST(regexp_extract(new_doc ->> 'user_id', '^-?\d{1,18}$') AS BIGINT) AS user_id,
       TRY_CAST(regexp_extract(new_doc ->> 'total_amount', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS total_amount,
       TRY_CAST(regexp_extract(new_doc ->> 'activity_reduce_amount', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS activity_reduce_amount,
       TRY_CAST(regexp_extract(new_doc ->> 'coupon_reduce_amount', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS coupon_reduce_amount,
       TRY_CAST(regexp_extract(new_doc ->> 'original_total_amount', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS original_total_amount,
       TRY_CAST(regexp_extract(new_doc ->> 'feight_fee', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS feight_fee,
       new_doc ->> 'expire_time' AS expire_time, new_doc ->> 'create_time' AS create_time,
       new_doc ->> 'operate_time' AS operate_time, strftime(created, '%Y-%m-%d') AS create_date,
       strftime(created, '%H') AS create_hour, epoch_ms(created) - 28800000 AS create_ts
FROM (SELECT *,
             try_strptime(regexp_extract(new_doc ->> 'create_time', '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                          '%Y-%m-%d %H:%M:%S') AS created
      FROM shop_changes)
WHERE table_name = 'order_info' AND op = 'c' AND new_doc IS NOT NULL
