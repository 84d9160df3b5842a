-- uses: dated_pages
SELECT dt, ch, count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(DISTINCT mid) AS device_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum,
       count(DISTINCT load_dt) AS load_ct, max(load_dt) AS last_load_dt
FROM (SELECT *, strftime(make_timestamp(epoch_us(ingest_time)) + INTERVAL 8 HOUR,
                         '%Y-%m-%d') AS load_dt
      FROM dated_pages)
GROUP BY ALL
