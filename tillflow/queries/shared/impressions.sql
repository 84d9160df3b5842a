-- One row per impression of a product.
-- uses: dated_pages
SELECT *
FROM (SELECT seq, ts, dt, page_id, place, shown, TRY_CAST(regexp_extract(shown.item, '^-?\d{1,18}$')
                                                          AS BIGINT) AS sku_id
      FROM (SELECT seq, ts, dt, page_id, unnest(displays) AS shown,
                   generate_subscripts(displays, 1) AS place
            FROM dated_pages))
WHERE shown.item_type = 'sku_id' AND sku_id IS NOT NULL
