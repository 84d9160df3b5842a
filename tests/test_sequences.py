"""Chunked scans match standard window functions without sending a hot key to a single task."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, pmod, spark_partition_id, when

from tests.support import assert_rows_equal
from tillflow.operators.sequences import (
    running_max,
    reverse_running_min,
    running_sum,
    with_next,
    with_previous,
    with_running_aggregates,
)
from tillflow.session import overridden

KEY, ORDER = ["key"], ["ts", "seq"]


def reference_window():
    return Window.partitionBy(*KEY).orderBy(*ORDER)


def events(spark, count):
    """Generate skewed events: a third share one key and timestamp, a tenth have a null key, some have null values."""
    seq = col("id")
    bucket = pmod(F.hash("id"), lit(30))
    return spark.range(count).select(
        when(bucket < 10, "hot")
        .when(bucket >= 13, (seq % 97).cast("string"))
        .alias("key"),
        when(bucket < 10, 5)
        .when(seq % 11 > 0, pmod(F.hash(seq + 1), lit(50)))
        .alias("ts"),
        seq.alias("seq"),
        when(seq % 7 > 2, pmod(F.hash(seq + 2), lit(1000))).alias("value"),
    )


@pytest.mark.parametrize("count", [0, 40, 5000])
def test_next_and_previous_match_lead_and_lag(spark, count):
    df, value = events(spark, count), col("value")
    assert_rows_equal(
        with_next(df, KEY, ORDER, other=value),
        df.withColumn("other", lead(value).over(reference_window())),
    )
    assert_rows_equal(
        with_previous(df, KEY, ORDER, other=value),
        df.withColumn("other", lag(value).over(reference_window())),
    )


@pytest.mark.parametrize("count", [0, 40, 5000])
def test_running_aggregates_match_window_aggregates(spark, count):
    df, value = events(spark, count), col("value")
    actual_df = with_running_aggregates(
        df,
        KEY,
        ORDER,
        high=running_max(value),
        total=running_sum(value),
        low=reverse_running_min(value),
    )
    following_window = reference_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    assert_rows_equal(
        actual_df,
        df.select(
            "*",
            F.max(value).over(reference_window()),
            F.sum(value).over(reference_window()),
            F.min(value).over(following_window),
        ),
    )


def test_query_planning_is_fast_with_many_shuffle_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "20000"}):
        start_time = time.monotonic()
        with_running_aggregates(
            events(spark, 10), KEY, ORDER, total=running_sum(col("value"))
        ).explain()
        assert time.monotonic() - start_time < 30


def test_hot_key_with_tied_timestamps_is_distributed_across_partitions(spark):
    options = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, options):
        paired_df = with_next(events(spark, 60_000), KEY, ORDER, other=col("seq"))
        partition_counts = (
            paired_df.groupBy(spark_partition_id())
            .agg(F.count("other").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 60_000 / 8
