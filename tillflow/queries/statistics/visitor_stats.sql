-- uses: dated_pages, unique_visits, bounces
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       p.vc, p.ch, p.ar, p.is_new, count(u.seq) AS uv_ct, count(*) AS pv_ct,
       count(*) FILTER (is_entry) AS sv_ct, count(b.seq) AS uj_ct,
       coalesce(sum(during_time), 0)::BIGINT AS dur_sum, min(p.ts) AS ts
FROM dated_pages p
LEFT JOIN unique_visits u ON u.seq = p.seq
LEFT JOIN bounces b ON b.seq = p.seq
GROUP BY ALL
