-- uses: event_lines
SELECT seq, user_id, event_time, event_type, product_id, epoch_ms(happened) - 28800000 AS event_ms
FROM (SELECT *,
             try_strptime(regexp_extract(event_time, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                          '%Y-%m-%d %H:%M:%S') AS happened
      FROM event_lines)
