-- uses: shop_changes
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, place)), place)
FROM (SELECT id, [0, 0] AS place, login_name, user_name, user_level, gender, birthday,
             create_time, operate_time
      FROM user_info
      UNION ALL
      SELECT id, [1, seq], new_doc ->> 'login_name', new_doc ->> 'user_name',
             new_doc ->> 'user_level', new_doc ->> 'gender', new_doc ->> 'birthday',
             new_doc ->> 'create_time', new_doc ->> 'operate_time'
      FROM shop_changes
      WHERE table_name = 'user_info' AND op IN ('c', 'u') AND follows_snapshot AND id IS NOT NULL)
GROUP BY id
