-- uses: dated_pages
SELECT seq, mid, ts, vc, ch, ar, is_new, page_id,
       CASE WHEN is_followed THEN 'matched' ELSE 'timeout' END AS outcome
FROM (SELECT *, coalesce(lead(ts) OVER w - ts < 10000, false) AS is_followed,
             lead(is_entry) OVER w AS next_is_entry
      FROM dated_pages
      WINDOW w AS (PARTITION BY mid ORDER BY ts, seq))
WHERE is_entry AND (NOT is_followed OR next_is_entry)
