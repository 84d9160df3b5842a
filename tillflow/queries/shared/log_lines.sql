-- Every raw log line with its parsed document, its verdict and its repaired new-visitor flag.
WITH parsed AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                   THEN TRY_CAST(payload AS JSON) END AS doc
    FROM app_log
), fields AS (
    SELECT *, doc ->> '$.common.mid' AS mid, doc ->> '$.common.is_new' AS claimed_new,
           TRY_CAST(regexp_extract(doc ->> '$.ts', '^-?\d{1,18}$') AS BIGINT) AS ts
    FROM parsed
), judged AS (
    SELECT *, mid IS NOT NULL AND ts IS NOT NULL AS is_clean,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN mid IS NULL THEN 'no_mid'
                WHEN ts IS NULL THEN 'bad_ts'
                WHEN (doc ->> '$.start') <> '' THEN 'start'
                WHEN json_type(doc, '$.page') = 'OBJECT' THEN 'page'
                ELSE 'no_page' END AS verdict
    FROM fields
)
SELECT *, CAST(CAST(epoch_ms(ts + 28800000) AS DATE) AS VARCHAR) AS dt,
       CASE WHEN claimed_new = '1'
             AND seq > min(seq) FILTER (claimed_new = '1' AND is_clean) OVER (PARTITION BY mid)
            THEN '0' ELSE claimed_new END AS is_new
FROM judged
