"""Audits the stored dimension tables against the source database's current rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, map_filter, map_keys, when

from tillflow.operators.rows import last_per_key

_ROW_KEY_COLUMNS = ["sink_table", "row_key"]


def detect_dimension_drift(
    stored_rows: DataFrame,
    layouts: DataFrame,
    rule_changes: DataFrame,
    mirror: DataFrame,
) -> DataFrame:
    """Return one row per difference between each dimension table and the mirror table named by its first rule.

    `problem` is `missing_row` for a key found only in the source, `extra_row` for a key found only in the
    dimension, and `stale_value` for each column whose string value differs. Source rows without the key
    column are skipped, and the rest are deduplicated by key, keeping the most recently changed row.
    """
    source_mappings = rule_changes.select("seq", "sink_table", "source_table").toDF(
        "created_seq", "sink_table", "table_name"
    )
    table_metadata = layouts.join(source_mappings, ["created_seq", "sink_table"])
    keyed_rows = mirror.join(table_metadata, "table_name").withColumn(
        "row_key", col("fields")[col("key_column")]
    )
    source_rows = last_per_key(
        keyed_rows.dropna(subset="row_key"), *_ROW_KEY_COLUMNS
    ).select(*_ROW_KEY_COLUMNS, col("fields").alias("source"))

    stored_fields = col("fields")
    source_fields = col("source")
    column_name = col("column_name")
    drift_type = (
        when(stored_fields.isNull(), "missing_row")
        .when(source_fields.isNull(), "extra_row")
        .otherwise("stale_value")
    )
    stale_columns = map_keys(
        map_filter(
            stored_fields,
            lambda column, value: ~value.eqNullSafe(source_fields[column]),
        )
    )
    reported_columns = when(drift_type == "stale_value", stale_columns).otherwise(
        array(lit(None))
    )
    return (
        stored_rows.join(source_rows, _ROW_KEY_COLUMNS, "full")
        .withColumn("column_name", explode(reported_columns))
        .withColumns(
            {
                "problem": drift_type,
                "stored_value": stored_fields[column_name],
                "source_value": source_fields[column_name],
            }
        )
        .drop("fields", "source")
    )
