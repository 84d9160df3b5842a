"""Typed temporary views over JSON lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.functions.times import parse_local_timestamp
from tillflow.operators.records import decode_records
from tillflow.operators.rows import repartition_if_needed
from tillflow.settings import SECOND_MS


def register_json_table(
    lines_df: DataFrame,
    name: str,
    schema: StructType,
    time_field: str,
    time_zone: str,
    delay_ms: int = SECOND_MS,
) -> DataFrame:
    """Register the JSON objects in `lines_df` as the temporary view `name` and return its DataFrame.

    The view has the fields of `schema` plus a `row_time` timestamp parsed from the local time
    string in `time_field`. For streams, `row_time` has a watermark delay of `delay_ms` to allow for late data.
    """
    df = decode_records(repartition_if_needed(lines_df), schema).withColumn(
        "row_time", parse_local_timestamp(col(time_field), time_zone)
    )
    watermarked_df = df.withWatermark("row_time", f"{delay_ms} milliseconds")
    watermarked_df.createOrReplaceTempView(name)
    return watermarked_df
