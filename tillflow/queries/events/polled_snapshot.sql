-- uses: event_lines, shop_changes
WITH events AS (
    SELECT seq, user_id, strftime(make_timestamp(epoch_us(ingest_time)) + INTERVAL 8 HOUR,
                                  '%Y-%m-%d') AS poll_dt
    FROM event_lines
), versions AS (
    SELECT id, 'c' AS op, user_name, user_level FROM user_info
    UNION ALL BY NAME
    SELECT id, op, seq, commit_us, new_doc ->> 'user_name' AS user_name,
           new_doc ->> 'user_level' AS user_level
    FROM shop_changes
    WHERE table_name = 'user_info' AND follows_snapshot
)
SELECT e.seq, e.user_id, e.poll_dt, v.user_name, v.user_level
FROM events e
JOIN versions v ON v.id::VARCHAR = e.user_id
WHERE v.seq IS NULL OR v.commit_us < epoch_us(e.poll_dt::TIMESTAMP - INTERVAL 8 HOUR)
QUALIFY row_number() OVER (PARTITION BY e.seq ORDER BY v.seq DESC NULLS LAST) = 1 AND v.op <> 'd'
