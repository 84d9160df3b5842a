-- Order line rows with their valid local time, and whether each is the first row of its line.
SELECT *, seq = min(seq) OVER (PARTITION BY id) AS is_first,
       try_strptime(regexp_extract(create_time, '^\d{4}(-\d\d){2} \d\d(:\d\d){2}$'),
                    '%Y-%m-%d %H:%M:%S') AS created
FROM order_detail
