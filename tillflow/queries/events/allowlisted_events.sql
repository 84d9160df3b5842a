-- uses: event_lines, aged_users
SELECT seq, user_id, event_time, event_type, coalesce(product_id, 0) AS product_id,
       user_name, user_age
FROM event_lines
JOIN aged_users ON user_id = id::VARCHAR
WHERE product_text IS NULL OR product_id IS NOT NULL
