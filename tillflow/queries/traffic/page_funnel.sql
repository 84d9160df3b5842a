-- uses: visit_pages
SELECT dt, ch, count(*) AS visit_ct,
       count(*) FILTER (steps LIKE '%D%') AS detail_ct,
       count(*) FILTER (steps LIKE '%D%C%') AS cart_ct,
       count(*) FILTER (steps LIKE '%D%C%T%') AS trade_ct,
       count(*) FILTER (steps LIKE '%D%C%T%P%') AS payment_ct
FROM (SELECT first(dt ORDER BY ts, seq) AS dt, first(ch ORDER BY ts, seq) AS ch,
             string_agg(CASE page_id WHEN 'good_detail' THEN 'D' WHEN 'cart' THEN 'C'
                                     WHEN 'trade' THEN 'T' WHEN 'payment' THEN 'P' END
                        ORDER BY ts, seq) AS steps
      FROM visit_pages
      GROUP BY mid, visit_no)
GROUP BY ALL
