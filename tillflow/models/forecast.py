"""Hourly order forecasts per province for the days after the training cutoff.

A forecast is the province's typical order count for that hour of the day, multiplied by a weekday
or weekend factor. One-off sales spikes are damped first, and low-volume provinces are smoothed
towards the shop-wide hourly profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    hour,
    least,
    lit,
    sequence,
    sqrt,
    substring,
    timestamp_add,
    transform,
    try_divide,
    weekday,
)

from tillflow.functions.times import to_epoch_ms
from tillflow.models.predictions import split_train_test
from tillflow.operators.orders import deduplicate_with_date
from tillflow.settings import Settings
from tillflow.storage import materialize

# Hourly counts are capped at this multiple of the median for that hour, plus three standard deviations.
_PEAK_FACTOR = 1.25
# Order count per hour of the day at which a province's profile and the shop-wide profile get equal weight.
_SMOOTHING_ORDERS = 50.0


def forecast_orders(
    orders: DataFrame, settings: Settings, horizon_hours: int = 72
) -> DataFrame:
    """Return forecast and actual hourly orders from the cutoff onwards, for each province with training data."""
    hour_start = concat(substring("create_time", 1, 13), lit(":00:00"))
    hourly_counts = materialize(
        deduplicate_with_date(orders)
        .filter(col("province_id").isNotNull())
        .groupBy("province_id", hour_start.alias("stt"))
        .agg(count("*").alias("order_ct"))
        .withColumn("ts", to_epoch_ms(col("stt"), settings.time_zone))
    )
    train_df, test_df = split_train_test(hourly_counts, settings)
    start = lit(settings.training_cut).cast("timestamp_ntz")
    offsets = sequence(lit(0), lit(horizon_hours - 1))
    horizon = transform(
        offsets, lambda offset: timestamp_add("HOUR", offset, start).cast("string")
    )
    forecast = _forecast_horizon(
        materialize(_damp_peaks(train_df.withColumns(_build_calendar_features()))),
        horizon,
    )
    return forecast.join(test_df, ["province_id", "stt"], "left").select(
        "province_id", "stt", coalesce("order_ct", lit(0)).alias("order_ct"), "forecast"
    )


def _forecast_horizon(damped_df: DataFrame, horizon: Column) -> DataFrame:
    """Compute the `forecast` for each province and each hour `stt` in the horizon."""
    province_totals = damped_df.groupBy("province_id").agg(
        F.sum("orders").alias("province_orders")
    )
    shop_hourly_totals = damped_df.groupBy("hour").agg(
        F.sum("orders").alias("shop_orders")
    )
    province_hourly_totals = damped_df.groupBy("province_id", "hour").agg(
        F.sum("orders").alias("own_orders")
    )
    day_type_totals = damped_df.groupBy("is_weekend").agg(
        F.sum("orders").alias("kind_orders"), count_distinct("day").alias("kind_days")
    )
    total_orders, total_days = map(
        lit, damped_df.agg(F.sum("orders"), count_distinct("day")).first()
    )

    expected = col("province_orders") * col("shop_orders") / total_orders
    observed = coalesce("own_orders", lit(0.0))
    share = (
        expected
        * (observed + _SMOOTHING_ORDERS)
        / (expected + _SMOOTHING_ORDERS)
        / total_orders
    )
    # Smooth each day type with one average day, so an unseen type falls back to the overall average.
    avg_daily_orders = try_divide(total_orders, total_days)
    daily_orders = coalesce(
        (col("kind_orders") + avg_daily_orders) / (col("kind_days") + 1),
        avg_daily_orders,
    )
    return (
        province_totals.withColumn("stt", explode(horizon))
        .withColumns(_build_calendar_features())
        .join(shop_hourly_totals, "hour", "left")
        .join(province_hourly_totals, ["province_id", "hour"], "left")
        .join(day_type_totals, "is_weekend", "left")
        .select(
            "province_id",
            "stt",
            coalesce(share * daily_orders, lit(0.0)).alias("forecast"),
        )
    )


def _build_calendar_features() -> dict[str, Column]:
    timestamp = col("stt").cast("timestamp_ntz")
    day = timestamp.cast("date")
    return {"day": day, "hour": hour(timestamp), "is_weekend": weekday(day) >= 5}


def _damp_peaks(train_df: DataFrame) -> DataFrame:
    """Add `orders`: the order count, scaled down in hours with a shop-wide spike."""
    shop_counts = train_df.groupBy("day", "hour").agg(
        F.sum("order_ct").alias("shop_ct")
    )
    median = F.median("shop_ct").over(Window.partitionBy("hour"))
    weight = least(
        lit(1.0), (_PEAK_FACTOR * median + 3 * sqrt(median)) / col("shop_ct")
    )
    weighted_df = train_df.join(
        shop_counts.withColumn("weight", weight), ["day", "hour"]
    )
    return weighted_df.withColumn("orders", col("order_ct") * col("weight"))
