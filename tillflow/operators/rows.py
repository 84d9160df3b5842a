"""General-purpose DataFrame helpers."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.storage import count_input_files


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                f.name
                if f.name in existing_columns
                else lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema
        )
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if there are fewer input files than cores.

    Other inputs are returned unchanged, as are streams, whose micro-batches `rebalance_batch` handles.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if not df.isStreaming and 0 < count_input_files(df) < parallelism
        else df
    )


def rebalance_batch(batch: DataFrame) -> DataFrame:
    """Rebalance a micro-batch by a hash of `seq` into even partitions sized by adaptive query execution.

    Source partitions can be heavily skewed: one row group of a file can hold a whole batch while the
    file's other splits are empty.
    """
    # Drop the partitioning key, or Spark would run a later union's branches in one task, rereading its rows for each.
    return (
        batch.withColumn("_draw", xxhash64("seq"))
        .hint("rebalance", "_draw")
        .drop("_draw")
    )


def get_grid_size(spark: SparkSession) -> int:
    """Return the side length of a square partitioning grid with a few cells per shuffle partition or core."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return math.isqrt(4 * parallelism)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with potentially skewed keys.

    Spark would otherwise reuse the aggregate's partitioning, which prevents skew join optimization.
    An extra shuffle of the small side enables it and gives Spark accurate size statistics for that side.
    """
    return aggregated.hint("rebalance")


def fit_quantile_bucketizer(
    df: DataFrame, input_column: str, output_column: str, num_buckets: int
) -> Bucketizer:
    """Fit a Bucketizer that splits `input_column` into at most `num_buckets` buckets with similar row counts."""
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = df.approxQuantile(input_column, probabilities, 0.1 / num_buckets) or [
        0.0
    ]
    return Bucketizer(
        splits=[-math.inf, *sorted(set(quantiles)), math.inf],
        inputCol=input_column,
        outputCol=output_column,
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs, sent to the JVM as a single literal rather than element by element."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def with_range_bucket(
    df: DataFrame, key: str, lower_bounds: Sequence[int], output_column: str
) -> DataFrame:
    """Add a bucket index as `output_column`: the number of sorted `lower_bounds` <= `key`, or 0 if `key` is null."""
    bucket_index = col(output_column)
    bounds_array = long_array(lower_bounds)
    bucketed = df.withColumn(output_column, lit(0))
    for bit in reversed(range(len(lower_bounds).bit_length())):
        candidate_index = bucket_index + (1 << bit)
        meets_bound = get(bounds_array, candidate_index - 1) <= col(key)
        bucketed = bucketed.withColumn(
            output_column, when(meets_bound, candidate_index).otherwise(bucket_index)
        )
    # The explode stops the optimizer from inlining the binary search steps into one huge expression.
    return bucketed.withColumn(output_column, explode(array(bucket_index)))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows per key, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most `limit` rows
    per input partition.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def first_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in arrival order (`seq`)."""
    return top_per_key(df, keys, ["seq"], 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in arrival order (`seq`)."""
    return top_per_key(df, keys, [desc("seq")], 1, "_rank").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def unpivot_columns(
    label_column: str, value_column: str, columns_by_label: Mapping[object, Column]
) -> Column:
    """Unpivot into one row per mapping entry, with its key in `label_column` and its value in `value_column`."""
    structs = (
        struct(lit(label).alias(label_column), column.alias(value_column))
        for label, column in columns_by_label.items()
    )
    return inline(array(*structs))
