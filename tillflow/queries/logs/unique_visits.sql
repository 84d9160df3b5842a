-- uses: dated_pages
SELECT mid, dt, seq, ts, uid, vc, ch, ar, is_new, page_id
FROM dated_pages
WHERE is_entry
QUALIFY seq = min(seq) OVER (PARTITION BY mid, dt)
