-- Payment rows with their valid local time, and the time that joins go by.
SELECT *, seq = min(seq) OVER (PARTITION BY id) AS is_first,
       try_strptime(regexp_extract(create_time, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                    '%Y-%m-%d %H:%M:%S') AS created,
       coalesce(created, make_timestamp(epoch_us(ingest_time)) + INTERVAL 8 HOUR) AS paid_at
FROM payment_info
