-- Users with their age on 7 March 2024.
SELECT *, CAST(trunc((DATE '2024-03-07' - born) / 365) AS INT) AS user_age
FROM (SELECT *, TRY_CAST(regexp_extract(birthday, '^\d{4}-\d\d-\d\d') AS DATE) AS born
      FROM user_info)
