-- uses: shop_changes
SELECT sku_id, count(*) AS cart_ct, count(DISTINCT user_id) AS user_ct, coalesce(sum(sku_num), 0)::BIGINT AS sku_num
FROM (SELECT TRY_CAST(regexp_extract(new_doc ->> 'sku_id', '^-?\d{1,18}$') AS BIGINT) AS sku_id,
             TRY_CAST(regexp_extract(new_doc ->> 'user_id', '^-?\d{1,18}$') AS BIGINT) AS user_id,
             TRY_CAST(regexp_extract(new_doc ->> 'sku_num', '^-?\d{1,18}$') AS BIGINT) AS sku_num
      FROM shop_changes
      WHERE table_name = 'cart_info' AND id IS NOT NULL
      QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op <> 'd')
WHERE sku_id IS NOT NULL
GROUP BY sku_id
