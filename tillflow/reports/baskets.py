"""Market basket analysis. A basket is the set of products in one order."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillflow.operators.rows import prepare_for_skew_join, get_grid_size, top_per_key
from tillflow.storage import Scratch, materialize


def get_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct, non-null `(order_id, sku_id)` pairs."""
    return order_lines.select("order_id", "sku_id").dropna().distinct()


def find_frequent_itemsets(
    order_lines: DataFrame, min_baskets: int = 3, one_in: int = 1000
) -> DataFrame:
    """Find all itemsets that occur in at least `min_baskets` baskets and have support of at least `1 / one_in`."""
    items = materialize(get_basket_items(order_lines))
    basket_count = max(items.select("order_id").distinct().count(), 1)
    min_count = max(min_baskets, math.ceil(basket_count / one_in))

    # Collect only frequent items. This bounds each array to `one_in` times the mean basket size,
    # regardless of how large an individual basket is.
    frequent_items = prepare_for_skew_join(
        items.groupBy("sku_id").count().filter(col("count") >= min_count)
    )
    baskets = materialize(
        items.join(frequent_items, "sku_id", "semi")
        .groupBy("order_id")
        .agg(collect_list("sku_id").alias("items"))
    )
    # FPGrowth converts minSupport back to a count by rounding up; subtracting 0.5 keeps that count exact.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    num_partitions = order_lines.sparkSession.sparkContext.defaultParallelism
    return (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets.select(
            array_join(sort_array("items").cast("array<string>"), ",").alias("sku_ids"),
            size("items").alias("set_size"),
            col("freq").alias("basket_ct"),
            (col("freq") / basket_count).alias("support"),
        )
    )


def find_co_purchased_products(order_lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` co-purchased products for each product, requiring at least two shared baskets.

    Products in only one basket cannot qualify. The rest are grouped into equivalence classes of products
    that occur in exactly the same baskets, and pairs are counted between classes. Products in the same
    class have equal counts and ties are broken by SKU ID, so only a class's lowest IDs can rank.
    """
    order_by = [desc("pair_ct"), "other_sku_id"]
    with Scratch() as scratch:
        items = scratch.table(get_basket_items(order_lines))
        basket_count = items.select("order_id").distinct().count()
        products = scratch.table(_assign_equivalence_classes(items))
        representatives = products.filter(col("sku_id") == col("class")).select(
            "sku_id", "class"
        )

        # A product can be among its own class's top matches, so keep one extra until self-pairs are removed.
        class_pairs = _find_top_class_pairs(
            items.join(representatives, "sku_id"), top_n + 1
        )
        lowest_id_products = top_per_key(
            products, ["class"], ["sku_id"], top_n + 1, "place"
        ).drop("place")
        other_products = lowest_id_products.toDF(
            "other_sku_id", "other_class", "other_ct"
        )
        top_matches = top_per_key(
            class_pairs.join(other_products, "other_class"),
            ["class"],
            order_by,
            top_n + 1,
            "place",
        )
        candidates = products.join(prepare_for_skew_join(top_matches), "class").filter(
            col("sku_id") != col("other_sku_id")
        )
        confidence = col("pair_ct") / col("own_ct")
        return materialize(
            top_per_key(candidates, ["sku_id"], order_by, top_n, "rank_no").select(
                "sku_id",
                "rank_no",
                "other_sku_id",
                "pair_ct",
                confidence.alias("confidence"),
                (confidence / (col("other_ct") / basket_count)).alias("lift"),
            )
        )


def _assign_equivalence_classes(items: DataFrame) -> DataFrame:
    """Return SKUs in at least two baskets, with their basket count (`own_ct`) and lowest equivalent ID (`class`)."""
    # Two sums of independent 64-bit hashes fingerprint a set of baskets without collecting it.
    hash_sums = (
        F.sum(xxhash64("order_id", lit(salt)).cast("decimal(38, 0)")) for salt in (0, 1)
    )
    products = (
        items.groupBy("sku_id")
        .agg(count("*").alias("own_ct"), concat_ws("/", *hash_sums).alias("baskets"))
        .filter(col("own_ct") >= 2)
    )
    classes = products.groupBy("baskets").agg(F.min("sku_id").alias("class"))
    return products.join(prepare_for_skew_join(classes), "baskets").select(
        "sku_id", "class", "own_ct"
    )


def _find_top_class_pairs(items: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` pairs per `class` by shared basket count (at least two), including self-pairs.

    The co-occurrence matrix is hash-partitioned into a grid by row and column, which mitigates skew from
    both very large baskets and very popular products. Each basket contributes only two short lists per
    cell. Pairs are generated, counted and pruned within the cell's task, so the full set is never shuffled.
    """
    grid_size = get_grid_size(items.sparkSession)
    cell_keys = ["row", "column"]
    bucket = pmod(xxhash64("class"), lit(grid_size))
    bucketed_classes = items.groupBy("order_id", bucket).agg(collect_list("class"))
    pair_counts = (
        bucketed_classes.toDF("order_id", "row", "ours")
        .join(bucketed_classes.toDF("order_id", "column", "theirs"), "order_id")
        .repartition(grid_size * grid_size, *cell_keys)
        .select(*cell_keys, "theirs", explode("ours").alias("class"))
        .select(*cell_keys, "class", explode("theirs").alias("other_class"))
        .groupBy(*cell_keys, "class", "other_class")
        .agg(count("*").alias("pair_ct"))
        .filter(col("pair_ct") >= 2)
    )
    order_by = [desc("pair_ct"), "other_class"]
    top_per_cell = top_per_key(
        pair_counts, [*cell_keys, "class"], order_by, top_n, "place"
    ).drop(*cell_keys, "place")
    return top_per_key(top_per_cell, ["class"], order_by, top_n, "place").drop("place")
