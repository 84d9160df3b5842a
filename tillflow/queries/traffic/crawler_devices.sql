-- uses: dated_pages
SELECT mid, dt, max(burst) AS peak_ct, first(ts ORDER BY burst DESC, ts) AS peak_ts,
       count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
       count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
FROM (SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts
                               RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS burst
      FROM dated_pages)
GROUP BY mid, dt
QUALIFY peak_ct >= 20
