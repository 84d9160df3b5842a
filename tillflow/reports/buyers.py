"""Recency, frequency and monetary value (RFM) analysis of buyers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    floor,
    lit,
    when,
)

from tillflow.functions.numbers import money_total
from tillflow.operators.orders import deduplicate_with_date
from tillflow.operators.rows import unpivot_columns
from tillflow.operators.sequences import running_sum, with_running_aggregates
from tillflow.schemas import MONEY_TOTAL
from tillflow.storage import materialize

MAX_SCORE = 5


def build_buyer_profiles(orders: DataFrame, as_of: Column) -> DataFrame:
    """Return each buyer's recency (days from their latest order to `as_of`), order count and total spend."""
    buyer_orders = deduplicate_with_date(orders).filter(col("user_id").isNotNull())
    return buyer_orders.groupBy("user_id").agg(
        datediff(as_of, F.max(col("dt").cast("date"))).alias("recency_days"),
        count("*").alias("order_ct"),
        money_total("total_amount").alias("order_amount"),
    )


def compute_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on each RFM metric, based on the exact fraction of buyers ranked below them.

    Cumulative counts over each metric's distinct values give the minimum value for each score.
    Only these thresholds are collected to the driver; buyers are then scored without a shuffle.
    """
    buyers = materialize(profiles)
    metrics = {
        "recency_score": (-col("recency_days")).cast(MONEY_TOTAL),
        "frequency_score": col("order_ct").cast(MONEY_TOTAL),
        "spending_score": col("order_amount"),
    }
    histogram = materialize(
        buyers.select(unpivot_columns("name", "merit", metrics))
        .groupBy("name", "merit")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        histogram, ["name"], ["merit"], so_far=running_sum(col("count"))
    )
    count_below = col("so_far") - col("count")
    score = (1 + floor(MAX_SCORE * count_below / max(buyers.count(), 1))).alias("score")
    thresholds = (
        cumulative_counts.groupBy("name", score)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        qualifying_scores = (
            when(metrics[name] >= row.merit, row.score)
            for row in thresholds
            if row.name == name
        )
        return array_max(array(lit(1), *qualifying_scores))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})
