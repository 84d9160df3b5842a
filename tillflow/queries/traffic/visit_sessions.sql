-- uses: visit_pages
SELECT first(seq ORDER BY ts, seq) AS first_seq, mid, first(ch ORDER BY ts, seq) AS ch,
       min(ts) AS start_ts, max(ts) AS end_ts, first(page_id ORDER BY ts, seq) AS landing_page,
       last(page_id ORDER BY ts, seq) AS exit_page, count(*) AS page_ct,
       coalesce(sum(during_time), 0)::BIGINT AS dur_sum
FROM visit_pages
GROUP BY mid, visit_no
