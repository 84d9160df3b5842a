-- uses: dated_pages
WITH entries AS (
    SELECT mid, seq, ts, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS row_no
    FROM dated_pages
    QUALIFY is_entry
)
SELECT 2 AS run_length, a.seq AS first_seq, a.mid, a.ts AS first_ts, b.seq AS last_seq, b.ts AS last_ts
FROM entries a
JOIN entries b ON b.mid = a.mid AND b.row_no = a.row_no + 1
WHERE b.ts - a.ts < 10000
UNION ALL
SELECT 3, a.seq, a.mid, a.ts, c.seq, c.ts
FROM entries a
JOIN entries b ON b.mid = a.mid AND b.row_no = a.row_no + 1
JOIN entries c ON c.mid = a.mid AND c.row_no = a.row_no + 2
WHERE c.ts - a.ts < 10000
