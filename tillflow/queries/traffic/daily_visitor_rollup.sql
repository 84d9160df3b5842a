-- uses: visitor_stats
SELECT dt, breakdown, segment, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct,
       sum(sv_ct)::BIGINT AS sv_ct, sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum,
       sum(uj_ct) / nullif(sum(sv_ct), 0) AS bounce_rate,
       sum(pv_ct) / nullif(sum(sv_ct), 0) AS pages_per_visit,
       sum(dur_sum) / nullif(sum(sv_ct), 0) AS ms_per_visit
FROM (SELECT *, left(stt, 10) AS dt,
             unnest(['total', 'hour', 'vc', 'ch', 'ar', 'is_new']) AS breakdown,
             unnest([NULL, substr(stt, 12, 2), vc, ch, ar, is_new]) AS segment
      FROM visitor_stats)
GROUP BY ALL
