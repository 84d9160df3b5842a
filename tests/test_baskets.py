"""Test market basket reports against brute-force reference results."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.support import assert_rows_equal, frame
from tillflow.reports.baskets import find_co_purchased_products, find_frequent_itemsets
from tillflow.storage import Scratch


def random_baskets(seed, num_baskets, sku_upper_bound, sizes):
    rng = random.Random(seed)
    return [
        set(rng.sample(range(-2, sku_upper_bound), rng.choice(sizes)))
        for _ in range(num_baskets)
    ]


def create_order_lines_df(spark, baskets):
    lines = [
        (order_id, sku) for order_id, basket in enumerate(baskets) for sku in basket
    ]
    return frame(
        spark,
        "order_id bigint, sku_id bigint",
        [*lines, *lines[::3], (None, 1), (999, None)],
    )


@pytest.mark.parametrize("small, large", [(60, 0), (60, 4), (5, 4)])
def test_co_purchased_products_match_brute_force_for_any_basket_size(
    spark, small, large
):
    baskets = random_baskets(
        1, small, 60 if large else 15, [1, 2, 3, 4]
    ) + random_baskets(2, large, 60, [8, 40, 55])
    sku_counts = Counter(sku for basket in baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for sku, sku_count in sku_counts.items():
        co_purchases = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == sku and count > 1
        )
        for rank, (neg_count, other) in enumerate(co_purchases[:5], 1):
            confidence = -neg_count / sku_count
            expected.append(
                (
                    sku,
                    rank,
                    other,
                    -neg_count,
                    confidence,
                    confidence / (sku_counts[other] / len(baskets)),
                )
            )
    assert_rows_equal(
        find_co_purchased_products(create_order_lines_df(spark, baskets)), expected
    )


def test_two_large_baskets_are_ranked_without_enumerating_pairs(spark):
    basket_size = 50_000
    lines_df = spark.range(2 * basket_size).select(
        (col("id") % 2).alias("order_id"), floor(col("id") / 2).alias("sku_id")
    )
    ranked_df = find_co_purchased_products(lines_df)
    assert_rows_equal(
        ranked_df.filter("sku_id > 4")
        .groupBy("rank_no", "other_sku_id", "pair_ct")
        .count(),
        [(other + 1, other, 2, basket_size - 5) for other in range(5)],
    )


def test_overlapping_large_baskets_are_ranked_without_materializing_pairs(
    spark, monkeypatch
):
    basket_matrix = np.random.default_rng(1).random((20, 2000)) < 0.5
    row_counts, materialize = [], Scratch.table
    monkeypatch.setattr(
        Scratch,
        "table",
        lambda *args: row_counts.append((df := materialize(*args)).count()) or df,
    )
    ranked_df = find_co_purchased_products(
        frame(
            spark, "order_id bigint, sku_id bigint", np.argwhere(basket_matrix).tolist()
        )
    )

    pair_counts = basket_matrix.T.astype(int) @ basket_matrix
    np.fill_diagonal(pair_counts, 0)
    top_skus = np.argsort(-pair_counts, axis=1, kind="stable")[:, :5]
    expected = [
        (sku, rank + 1, other, pair_counts[sku, other])
        for (sku, rank), other in np.ndenumerate(top_skus)
    ]
    assert_rows_equal(
        ranked_df.drop("confidence", "lift"), [row for row in expected if row[3] >= 2]
    )
    assert max(row_counts) <= basket_matrix.sum()


@pytest.mark.parametrize("one_in, needed", [(1000, 3), (10, 7)])
def test_frequent_itemsets_match_brute_force(spark, one_in, needed):
    baskets = random_baskets(3, 65, 11, [1, 2, 5]) + [{100 + n} for n in range(5)]
    itemset_counts = Counter(
        s
        for basket in baskets
        for n in range(1, 6)
        for s in combinations(sorted(basket), n)
    )
    expected = [
        (",".join(map(str, s)), len(s), count, count / 70)
        for s, count in itemset_counts.items()
        if count >= needed
    ]
    assert_rows_equal(
        find_frequent_itemsets(create_order_lines_df(spark, baskets), one_in=one_in),
        expected,
    )
