"""Interval joins, as-of joins and dimension lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    rand,
    sequence,
    unix_millis,
    xxhash64,
)

from tillflow.functions.times import interval_from_ms
from tillflow.operators.rows import union_all
from tillflow.operators.sequences import running_max, with_running_aggregates
from tillflow.settings import SECOND_MS

# Time slice width as a multiple of the join range. One in eight right rows is replicated to a second slice.
_RANGES_PER_SLICE = 8


def interval_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    left_time: str,
    right_time: str,
    lower_ms: int,
    upper_ms: int,
    how: str = "inner",
    lanes: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Join on `join_key` where `lower_ms <= right_time - left_time <= upper_ms`.

    Supports batch DataFrames and watermarked streams, where the range lets Spark evict state that
    can no longer match. Rows are bucketed by key and time slice, so a key that recurs over time is
    spread across tasks and only rows close in time are compared.

    In batch mode, adaptive query execution handles key skew within a slice. On streams, left rows are
    salted into `lanes` buckets, at the cost of replicating every right row that many times. The salt
    is a hash of the `position` column. Without it, the salt depends on row order within each
    partition, so left rows must come directly from their source.
    """
    if lower_ms > upper_ms:
        raise ValueError("the join range is empty")
    slice_ms = _RANGES_PER_SLICE * max(upper_ms - lower_ms, SECOND_MS)

    def get_slice_index(time_column: str, offset_ms: int) -> Column:
        return floor((unix_millis(time_column) + offset_ms) / slice_ms)

    lanes = lanes if left.isStreaming else 1
    # A seeded random salt spreads even exact duplicates, and is reproducible when a task retry rereads its partition.
    salt_expr = (
        pmod(xxhash64(position), lit(lanes)) if position else floor(rand(0) * lanes)
    )
    salt = salt_expr if lanes > 1 else 0
    first_bucket = get_slice_index(right_time, -upper_ms) * lanes
    last_bucket = get_slice_index(right_time, -lower_ms) * lanes + (lanes - 1)
    left = left.withColumn("_cell", get_slice_index(left_time, 0) * lanes + salt)
    right = right.withColumnRenamed(join_key, "_right_key").withColumn(
        "_right_cell", explode(sequence(first_bucket, last_bucket))
    )
    left_timestamp = col(left_time)
    conditions = [
        col(join_key) == col("_right_key"),
        col("_cell") == col("_right_cell"),
        col(right_time).between(
            left_timestamp + interval_from_ms(lower_ms),
            left_timestamp + interval_from_ms(upper_ms),
        ),
    ]
    return left.join(right, conditions, how).drop("_cell", "_right_cell", "_right_key")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    join_key: str,
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Add the maximum `value_column` in `history` for each row's `join_key`, at or before its `time_column`.

    Both sides need `join_key`, `time_column` and a `seq` that is unique within a key and time. Use a
    struct for `value_column` whose leading fields define precedence. The two sides are unioned into
    one timeline and scanned with a running maximum, which avoids join fan-out.
    """
    keyed_history = history.filter(col(join_key).isNotNull()).select(
        join_key, time_column, "seq", value_column
    )
    timeline = union_all(
        [
            df.withColumn("_asks", lit(True)),
            keyed_history.withColumn("_asks", lit(False)),
        ]
    )
    aggregated = with_running_aggregates(
        timeline,
        [join_key],
        [time_column, "_asks", "seq"],
        _best=running_max(col(value_column)),
    )
    return aggregated.filter("_asks").select(
        *df.columns, col("_best").alias(value_column)
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    columns: Mapping[str, Column | str],
) -> DataFrame:
    """Add `columns` from the dimension row whose `id` matches `foreign_key`. Unmatched facts get nulls.

    No broadcast hint is set: Spark broadcasts a dimension below its size threshold and
    otherwise shuffles, splitting skewed partitions.
    """
    dimension_columns = (
        (col(source) if isinstance(source, str) else source).alias(name)
        for name, source in columns.items()
    )
    return facts.join(
        dimension.select(col("id").alias(foreign_key), *dimension_columns),
        foreign_key,
        "left",
    )


def coalesce_fields(
    record: Column, fallback: Column, field_names: Sequence[str]
) -> list[Column]:
    """Return the named fields of the struct `record`, filling nulls from `fallback`."""
    return [coalesce(record[name], fallback[name]).alias(name) for name in field_names]
