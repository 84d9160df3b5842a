-- Product actions with their valid local time.
SELECT *,
       try_strptime(regexp_extract(create_time, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                    '%Y-%m-%d %H:%M:%S') AS created
FROM product_actions
