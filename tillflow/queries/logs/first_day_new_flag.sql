-- uses: log_lines
SELECT seq, mid, dt, claimed_new,
       CASE WHEN claimed_new = '1' AND dt::DATE <> first_day THEN '0' ELSE claimed_new END AS is_new
FROM log_lines
LEFT JOIN (SELECT mid, arg_min(dt::DATE - (claimed_new = '0')::INT, seq) AS first_day
           FROM log_lines
           WHERE is_clean AND claimed_new IN ('0', '1')
           GROUP BY mid) USING (mid)
WHERE is_clean
