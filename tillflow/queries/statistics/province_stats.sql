-- uses: sold_lines
SELECT window_start::VARCHAR AS stt, (window_start + INTERVAL 10 SECOND)::VARCHAR AS edt,
       province_id, dim_name AS province_name, area_code AS province_area_code,
       iso_code AS province_iso_code, iso_3166_2 AS province_3166_2_code,
       coalesce(sum(split_total_amount), 0)::DECIMAL(26, 2) AS order_amount,
       count(DISTINCT order_id) AS order_count, 1709740800000 AS ts
FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, created) AS window_start FROM sold_lines)
LEFT JOIN base_dims ON dim_table = 'base_province' AND id = province_id
GROUP BY ALL
