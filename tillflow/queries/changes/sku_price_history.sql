-- uses: price_changes
WITH events AS (
    SELECT id AS sku_id, true AS is_live,
           TRY_CAST(regexp_extract(price, '^-?\d{1,14}(\.\d\d?)?$')
                    AS DECIMAL(16, 2)) AS price
    FROM sku_info
    UNION ALL BY NAME
    SELECT * FROM price_changes
), turns AS (
    SELECT *
    FROM events
    WINDOW w AS (PARTITION BY sku_id ORDER BY seq NULLS FIRST)
    QUALIFY NOT (is_live AND lag(is_live, 1, false) OVER w
                 AND price IS NOT DISTINCT FROM lag(price) OVER w)
)
SELECT sku_id, (sum(is_live::INT) OVER w)::INT AS version_no, price,
       commit_us // 1000 AS valid_from_ms, lead(commit_us) OVER w // 1000 AS valid_to_ms
FROM turns
WINDOW w AS (PARTITION BY sku_id ORDER BY seq NULLS FIRST)
QUALIFY is_live
