-- uses: product_stats
WITH words AS (
    SELECT stt, edt, click_ct AS "CLICK", cart_ct AS "CART", order_ct AS "ORDER",
           unnest(regexp_extract_all(lower(sku_name), '[\pL\pN]+')) AS keyword
    FROM product_stats
)
SELECT keyword, sum(earned)::BIGINT AS ct, source, stt, edt,
       epoch_ms(stt::TIMESTAMP) - 28800000 AS ts
FROM words UNPIVOT (earned FOR source IN ("CLICK", "CART", "ORDER"))
WHERE earned > 0
GROUP BY ALL
