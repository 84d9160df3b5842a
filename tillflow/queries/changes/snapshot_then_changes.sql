-- uses: shop_changes
SELECT 'snapshot' AS phase, 0::BIGINT AS seq, id, 'insert' AS change_type,
       user_name, user_level, gender, birthday
FROM user_info
UNION ALL
SELECT 'change', seq, id, change_type, row_doc ->> 'user_name', row_doc ->> 'user_level',
       row_doc ->> 'gender', row_doc ->> 'birthday'
FROM shop_changes
WHERE table_name = 'user_info' AND follows_snapshot
