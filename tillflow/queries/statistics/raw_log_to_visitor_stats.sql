-- uses: log_lines
WITH views AS (
    SELECT seq, ts, dt, mid, is_new, doc ->> '$.common.vc' AS vc, doc ->> '$.common.ch' AS ch,
           doc ->> '$.common.ar' AS ar, coalesce(doc ->> '$.page.last_page_id', '') = '' AS is_entry,
           TRY_CAST(regexp_extract(doc ->> '$.page.during_time', '^-?\d{1,18}$')
                    AS BIGINT) AS during_time,
           time_bucket(INTERVAL 10 SECOND, epoch_ms(ts + 28800000)) AS window_start
    FROM log_lines
    WHERE verdict = 'page'
), judged AS (
    SELECT *, seq = min(seq) FILTER (is_entry) OVER (PARTITION BY mid, dt) AS is_unique,
           coalesce(lead(ts) OVER w - ts < 10000 AND NOT lead(is_entry) OVER w, false) AS moved_on
    FROM views
    WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       vc, ch, ar, is_new, count(*) FILTER (is_unique) AS uv_ct, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(*) FILTER (is_entry AND NOT moved_on) AS uj_ct,
       coalesce(sum(during_time), 0)::BIGINT AS dur_sum, min(ts) AS ts
FROM judged
GROUP BY ALL
