-- The seed dimensions under the values that the change stream stored, as one map per row.
-- uses: upsert_dimensions
WITH seeds AS (
    UNPIVOT (SELECT 'dim_' || dim_table AS sink_table, id, dim_name AS name, dim_name AS spu_name,
                    dim_name AS tm_name, area_code, iso_code, iso_3166_2
             FROM base_dims
             UNION ALL BY NAME
             SELECT 'dim_sku_info' AS sink_table, id, COLUMNS(* EXCLUDE id)::VARCHAR FROM sku_info)
    ON COLUMNS(* EXCLUDE (sink_table, id))
    INTO NAME column_name VALUE column_value
), cells AS (
    SELECT sink_table, id, column_name, arg_max(column_value, layer) AS column_value
    FROM (SELECT *, 0 AS layer FROM seeds
          UNION ALL BY NAME
          SELECT *, 1 AS layer, TRY_CAST(regexp_extract(row_key, '^-?\d{1,18}$') AS BIGINT) AS id
          FROM upsert_dimensions)
    GROUP BY ALL
)
SELECT sink_table, id, map(list(column_name), list(column_value)) AS field
FROM cells
GROUP BY ALL
