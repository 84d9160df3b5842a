SELECT seq, strftime(make_timestamp(epoch_us(ingest_time)) + INTERVAL 8 HOUR,
                     '%Y-%m-%d') AS dt, payload
FROM app_log
