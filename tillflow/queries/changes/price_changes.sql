-- The changes to products after the snapshot, with the price that each states.
-- uses: shop_changes
SELECT id AS sku_id, seq, commit_us, op <> 'd' AS is_live,
       TRY_CAST(regexp_extract(new_doc ->> 'price', '^-?\d{1,14}(\.\d\d?)?$')
                AS DECIMAL(16, 2)) AS price
FROM shop_changes
WHERE table_name = 'sku_info' AND follows_snapshot AND id IS NOT NULL
