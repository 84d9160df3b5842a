"""Approximate reports built on bounded-size sketches, which avoid shuffling page log rows.

Distinct devices are counted with theta sketches. These depend only on the set of devices, so
duplicates and row order do not affect the estimates. Counts are exact until a sketch reaches capacity.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillflow.functions.pages import clicked_sku
from tillflow.functions.times import local_date, format_local_date
from tillflow.operators.product_stats import display_measures
from tillflow.operators.rows import get_grid_size

# 2**14 hashes per sketch: 128 KB at most, and a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters per day; bounds the error of each count to 0.05% of the day's impressions.
_MAX_TRACKED_PRODUCTS = 6_000


def _device_sketch() -> Column:
    # Sketches skip empty strings, so hash first to count an empty device ID too.
    return theta_sketch_agg(xxhash64("mid"), _SKETCH_LG_NOM_ENTRIES)


def build_daily_device_sketches(pages: DataFrame, time_zone: str) -> DataFrame:
    """Count page views and build a `devices` theta sketch per day and channel."""
    return pages.groupBy(format_local_date(col("ts"), time_zone).alias("dt"), "ch").agg(
        count("*").alias("pv_ct"), _device_sketch().alias("devices")
    )


def estimate_active_devices(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing `window_days` distinct devices for each day and channel with a sketch."""
    is_sketch_date = col("days_later") == 0
    report_date = date_add(col("dt").cast("date"), col("days_later")).cast("string")
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(report_date.alias("dt"), "ch")
        .agg(
            F.max(when(is_sketch_date, col("pv_ct"))).alias("pv_ct"),
            F.max(when(is_sketch_date, theta_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            theta_sketch_estimate(
                theta_union_agg("devices", _SKETCH_LG_NOM_ENTRIES)
            ).alias("week_devices"),
        )
        .filter(col("pv_ct").isNotNull())
    )


def estimate_dwell_quantiles(pages: DataFrame, time_zone: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page type."""
    estimates = percentile_approx(
        "during_time", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        pages.filter(col("during_time") >= 0)
        .groupBy(format_local_date(col("ts"), time_zone).alias("dt"), "page_id")
        .agg(
            count("*").alias("view_ct"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_skus(
    pages: DataFrame, time_zone: str, min_share: float = 0.01
) -> DataFrame:
    """Return SKUs with at least `min_share` of a day's impressions; may include some just below it."""
    threshold = 0.9 * min_share
    top_skus = call_function(
        "approx_top_k",
        col("sku_id"),
        lit(2 * math.ceil(1 / threshold)),
        lit(_MAX_TRACKED_PRODUCTS),
    )
    return (
        display_measures(pages)
        .groupBy(local_date(col("ts"), time_zone).alias("dt"))
        .agg(count("*").alias("day_total"), top_skus.alias("leaders"))
        .select(
            col("dt").cast("string"),
            inline("leaders").alias("sku_id", "display_ct"),
            "day_total",
        )
        .filter(col("display_ct") >= threshold * col("day_total"))
    )


def estimate_category_overlap(pages: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate per-category and shared device counts for each pair of clicked categories.

    The output size depends on the number of categories, not input rows. Each category's sketch is
    replicated across a grid of blocks for the self-join, so no task needs all the sketches.
    """
    categories = skus.select(col("id").alias("sku_id"), "category3_id").dropna()
    grid_size = get_grid_size(pages.sparkSession)
    grid_keys = ["grid_row", "grid_column"]
    sketches = (
        pages.select("mid", clicked_sku().alias("sku_id"))
        .filter(col("sku_id").isNotNull())
        .join(categories, "sku_id")
        .groupBy("category3_id")
        .agg(_device_sketch().alias("sketch"))
        .withColumn("devices", theta_sketch_estimate("sketch"))
        .withColumn(
            "own_block", pmod(xxhash64("category3_id"), lit(grid_size)).cast("int")
        )
        .withColumn("other_block", explode(sequence(lit(0), lit(grid_size - 1))))
    )
    # Repartition explicitly: sketches are small but costly to intersect, so size must not set parallelism.
    left = sketches.toDF("category_a", "sketch_a", "devices_a", *grid_keys).repartition(
        grid_size * grid_size, *grid_keys
    )
    right = sketches.toDF(
        "category_b", "sketch_b", "devices_b", *reversed(grid_keys)
    ).repartition(grid_size * grid_size, *grid_keys)
    shared_devices = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        left.join(right, grid_keys)
        .filter(col("category_a") < col("category_b"))
        .select(
            "category_a",
            "category_b",
            "devices_a",
            "devices_b",
            shared_devices.alias("shared_devices"),
        )
    )
