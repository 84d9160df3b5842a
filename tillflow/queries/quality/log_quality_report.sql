-- uses: log_lines
SELECT dt, verdict, count(*) AS line_ct, count(*) FILTER (is_resent) AS resent_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
FROM (SELECT verdict, seq > min(seq) OVER (PARTITION BY payload) AS is_resent,
             strftime(make_timestamp(epoch_us(ingest_time)) + INTERVAL 8 HOUR,
                      '%Y-%m-%d') AS dt
      FROM log_lines)
GROUP BY dt, verdict
