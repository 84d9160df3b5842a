"""Skew-resistant lead, lag and running aggregates per key.

A plain window sends all rows of a key to one task, and one crawler can account for a third of a log.
Instead, a bounded, hash-based sample of boundary rows splits each key's sequence into chunks of
roughly equal size. Windows run per chunk, and results are combined exactly across boundaries. A hot
key is split in proportion to its row count, even when all its rows share one timestamp. The choice
of boundaries never affects the result.

The `order_by` columns must uniquely identify a row within its key. The input is scanned more than
once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillflow.operators.rows import join_null_safe

_CHUNKS_PER_PARTITION = 8
_MIN_CHUNKS, _MAX_CHUNKS = 64, 65_536


@dataclass(frozen=True)
class Running:
    """A running aggregate over a key's rows up to the current row, or from it onwards if `backward`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False

    def frame(
        self, partition_by: Sequence[str], order_by: Sequence[str], end: int
    ) -> WindowSpec:
        direction = desc if self.backward else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, end)


def running_max(value: Column) -> Running:
    """Define a running maximum of non-null values up to and including the current row."""
    return Running(value, F.max, greatest)


def reverse_running_min(value: Column) -> Running:
    """Define a running minimum of non-null values from the current row onwards."""
    return Running(value, F.min, least, backward=True)


def running_sum(value: Column) -> Running:
    """Define a cumulative sum up to and including the current row."""
    return Running(
        value,
        F.sum,
        lambda chunk_sum, carry: coalesce(chunk_sum + carry, chunk_sum, carry),
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: Running
) -> DataFrame:
    """Add one column per running aggregate."""
    chunked = _with_chunks(df, keys, order_by)
    chunk_keys = [*keys, "_chunk"]
    chunk_aggregates = (
        chunked.filter("_is_split")
        .groupBy(*chunk_keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    # Only keys that were split appear here, so there are at most two rows per boundary.
    carryover = chunk_aggregates.select(
        *chunk_keys,
        *(
            spec.aggregate(col(name))
            .over(spec.frame(keys, ["_chunk"], -1))
            .alias(f"_into_{name}")
            for name, spec in columns.items()
        ),
    )
    partial_aggregates = chunked.withColumns(
        {
            name: spec.aggregate(spec.value).over(
                spec.frame(chunk_keys, order_by, Window.currentRow)
            )
            for name, spec in columns.items()
        }
    )
    return join_null_safe(
        partial_aggregates, broadcast(carryover), chunk_keys, "left"
    ).select(
        *df.columns,
        *(
            spec.combine(col(name), col(f"_into_{name}")).alias(name)
            for name, spec in columns.items()
        ),
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: Column
) -> DataFrame:
    """Add values from the next row of the same key (lead), or nulls on the key's last row."""
    return _with_adjacent_row(df, keys, order_by, 1, columns)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: Column
) -> DataFrame:
    """Add values from the previous row of the same key (lag), or nulls on the key's first row."""
    return _with_adjacent_row(df, keys, order_by, -1, columns)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset: int,
    columns: dict[str, Column],
) -> DataFrame:
    # Replicate each boundary row into both adjacent chunks, then keep the copy in its lead/lag row's chunk.
    chunk = col("_chunk")
    is_boundary = col("_is_cut")
    target_chunks = when(is_boundary, array(chunk - 1, chunk)).otherwise(array(chunk))
    output_chunk = chunk if offset > 0 else chunk - is_boundary.cast("int")
    window = Window.partitionBy(*keys, "_side").orderBy(*order_by)
    return (
        _with_chunks(df, keys, order_by)
        .withColumn("_side", explode(target_chunks))
        .withColumns(
            {name: lead(value, offset).over(window) for name, value in columns.items()}
        )
        .filter(col("_side") == output_chunk)
        .select(*df.columns, *columns)
    )


def _with_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_chunk` (the number of the key's boundaries at or before the row), `_is_cut` and `_is_split`."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_chunks = min(
        max(num_partitions * _CHUNKS_PER_PARTITION, _MIN_CHUNKS), _MAX_CHUNKS
    )
    max_boundaries = 2 * num_chunks - 1

    position = col("_position")
    chunk = col("_chunk")
    positioned = df.withColumn("_position", struct(*order_by))
    rows_per_chunk = df.select(floor(count("*") / num_chunks) + 1).scalar()
    boundaries = (
        positioned.select(*keys, position, xxhash64(*keys, position).alias("_draw"))
        .filter(pmod("_draw", rows_per_chunk) == 0)
        .orderBy("_draw", *keys, position)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(sort_array(collect_list(position)).alias("_cuts"))
    )

    # Binary search over the key's boundaries, unrolled so that it stays in generated code.
    positioned = join_null_safe(
        positioned, broadcast(boundaries), keys, "left"
    ).withColumn("_chunk", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_chunk = chunk + (1 << bit)
        reached_boundary = try_element_at("_cuts", candidate_chunk) <= position
        positioned = positioned.withColumn(
            "_chunk", when(reached_boundary, candidate_chunk).otherwise(chunk)
        )
    chunk_info = struct(
        chunk,
        get("_cuts", chunk - 1).eqNullSafe(position).alias("_is_cut"),
        col("_cuts").isNotNull().alias("_is_split"),
    )
    # The `inline` generator is an optimization barrier. Without it, Catalyst would expand the search steps
    # into one exponentially large expression when it traces a downstream join key back to its source.
    return positioned.withColumn("_found", chunk_info).select(
        *df.columns, inline(array("_found"))
    )
