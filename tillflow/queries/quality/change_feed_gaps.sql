-- uses: shop_changes
SELECT seq, table_name, id, lag(seq) OVER w AS previous_seq,
       CASE WHEN op = 'c' AND lag(op) OVER w <> 'd' THEN 'insert_of_live_row'
            WHEN op IN ('u', 'd') AND lag(op) OVER w = 'd' THEN 'change_after_delete'
            WHEN op IN ('u', 'd') AND old_fields <> lag(new_fields) OVER w THEN 'before_mismatch'
       END AS problem
FROM shop_changes
WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY table_name, id ORDER BY seq)
QUALIFY problem IS NOT NULL
