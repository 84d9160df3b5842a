-- uses: routed_sales, overlaid_dimensions
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       province_id, field['name'] AS province_name, field['area_code'] AS province_area_code,
       field['iso_code'] AS province_iso_code, field['iso_3166_2'] AS province_3166_2_code,
       coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount,
       count(DISTINCT order_id) AS order_count, 1709740800000 AS ts
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, created) AS window_start FROM routed_sales)
LEFT JOIN overlaid_dimensions ON sink_table = 'dim_base_province' AND id = province_id
GROUP BY ALL
