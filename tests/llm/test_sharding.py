import random
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.support import assert_native_plan
from tests.support import assert_rows_equal, frame
from tillflow.llm.sharding import assign_shards

ROW_SCHEMA = "id bigint, size bigint, key string"


def shard(df, num_shards, **options):
    return assign_shards(df, col("size"), col("key"), col("id"), num_shards, **options)


@cache
def smallest_largest_part(sizes, parts):
    if parts == 1 or len(sizes) == 1:
        return sum(sizes)
    return min(
        max(sum(sizes[:n]), smallest_largest_part(sizes[n:], parts - 1))
        for n in range(1, len(sizes))
    )


@pytest.mark.parametrize(
    "groups, hot_rows, resolution",
    [(150, 0, 2), (150, 400, 2), (9, 0, 512), (3, 0, 512)],
    ids=["coarse histogram", "hot group", "barely enough groups", "too few groups"],
)
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, groups, hot_rows, resolution
):
    rng = random.Random(groups)
    rows = [(n, rng.randint(20, 60), f"g{n % groups}") for n in range(2 * groups)] + [
        (7, 40, "hot")
    ] * hot_rows
    actual = (
        shard(frame(spark, ROW_SCHEMA, rows), 8, resolution=resolution)
        .withColumn("hash", xxhash64("key"))
        .collect()
    )
    actual.sort(key=lambda row: (row.shard, row.slot))
    assert_rows_equal([row[:3] for row in actual], rows)
    assert [(row.hash, row.id) for row in actual] == sorted(
        (row.hash, row.id) for row in actual
    )

    sizes = tuple(
        sum(row.size for row in group_rows)
        for _, group_rows in groupby(actual, lambda row: row.key)
    )
    shards = {
        shard_id: list(shard_rows)
        for shard_id, shard_rows in groupby(actual, lambda row: row.shard)
    }
    assert list(shards) == list(range(min(len(sizes), 8)))
    assert len({(row.key, row.shard) for row in actual}) == len(sizes)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    *other_sizes, max_size = sorted(
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    )
    assert max_size == smallest_largest_part(sizes, 8)
    assert not hot_rows or max(other_sizes) < sum(other_sizes) / 5


def test_many_shards_are_balanced_within_tolerance(spark):
    df = spark.range(100_000).selectExpr("id", "1 + id % 9 AS size", "id AS key")
    sizes = [
        size
        for _, size in shard(df, 200, tolerance=0.01, resolution=16)
        .groupBy("shard")
        .sum("size")
        .collect()
    ]
    assert len(sizes) == 200 and max(sizes) <= 1.01 * (sum(sizes) / 200 + 9)


def test_handles_nulls_duplicates_and_column_name_collisions(spark, capsys):
    rows = [(None, None, None, "old", 1)] * 2 + [(1, -5, None, "old", 2)]
    sharded_df = shard(frame(spark, f"{ROW_SCHEMA}, slot string, `row.x` int", rows), 4)
    assert sharded_df.columns == ["id", "size", "key", "row.x", "shard", "slot"]
    assert_rows_equal(
        sharded_df,
        [
            (None, None, None, 1, 0, 0),
            (None, None, None, 1, 0, 1),
            (1, -5, None, 2, 0, 2),
        ],
    )
    assert_native_plan(sharded_df, capsys)


def test_empty_input_returns_no_shards(spark):
    assert shard(frame(spark, ROW_SCHEMA, []), 8).isEmpty()
