-- The page log with each row's visit.
-- uses: dated_pages
SELECT *, sum(is_entry::INT) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit_no
FROM dated_pages
