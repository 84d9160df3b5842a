import random

import pytest
from pyspark.sql.functions import col, timestamp_millis

from tests.support import assert_rows_equal, frame
from tillflow.operators.joins import as_of_join, interval_join


def random_rows(seed, count, max_seconds):
    rng = random.Random(seed)
    return [
        (
            seq,
            rng.choice([1, 1, 2, None]),
            rng.randrange(-max_seconds, max_seconds) * 1000,
        )
        for seq in range(count)
    ]


@pytest.mark.parametrize(
    "lower, upper, how, lanes",
    [(-5000, 5000, "inner", 1), (-1000, 9000, "left", 3), (0, 0, "left", 1)],
)
def test_interval_join_matches_brute_force(spark, lower, upper, how, lanes):
    left = random_rows(1, 150, 200)
    right = random_rows(2, 150, 200)

    def make_df(rows, side):
        df = frame(spark, f"{side} int, key int, ms bigint", rows)
        return df.select(side, "key", timestamp_millis("ms").alias(f"{side}_at"))

    expected = []
    for seq, key, ms in left:
        matches = [
            right_seq
            for right_seq, k, ts in right
            if key is not None and k == key and lower <= ts - ms <= upper
        ]
        expected += [
            (seq, right_seq)
            for right_seq in matches or ([None] if how == "left" else [])
        ]
    joined_df = interval_join(
        make_df(left, "a"),
        make_df(right, "b"),
        "key",
        "a_at",
        "b_at",
        lower,
        upper,
        how,
        lanes,
    )
    assert_rows_equal(joined_df.select("a", "b"), expected)


def test_interval_join_rejects_empty_range(spark):
    with pytest.raises(ValueError, match="empty"):
        interval_join(spark.range(1), spark.range(1), "id", "a", "b", 1, 0)


def test_as_of_join_returns_max_value_at_or_before_timestamp(spark):
    rows = random_rows(3, 120, 20)
    history = random_rows(4, 60, 20)
    schema = "seq int, key int, ms bigint"
    history_df = frame(spark, schema, history).withColumn("value", col("seq"))
    expected = [
        (
            seq,
            key,
            ms,
            max(
                (
                    v
                    for v, k, ts in history
                    if key is not None and k == key and ts <= ms
                ),
                default=None,
            ),
        )
        for seq, key, ms in rows
    ]
    assert_rows_equal(
        as_of_join(frame(spark, schema, rows), history_df, "key", "ms", "value"),
        expected,
    )
