"""Labels, features and baselines for the bounce and payment prediction tasks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from tillflow.functions.times import to_epoch_ms
from tillflow.operators.joins import lookup
from tillflow.operators.orders import deduplicate_with_date
from tillflow.operators.rows import join_null_safe
from tillflow.operators.visits import classify_entries
from tillflow.settings import Settings
from tillflow.storage import materialize


@dataclass(frozen=True)
class PredictionTask:
    """A training set (`history`) and a test set (`later`). The test set includes a `baseline` score."""

    history: DataFrame
    later: DataFrame
    label: str
    categories: tuple[str, ...]
    quantities: tuple[str, ...] = ()


def split_train_test(df: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set with `ts` before the training cutoff and a test set with the rest."""
    if settings.training_cut is None:
        raise ValueError("training_cut must say until when models learn")
    is_train = col("ts") < to_epoch_ms(lit(settings.training_cut), settings.time_zone)
    return df.filter(is_train), df.filter(~is_train)


def build_bounce_task(pages: DataFrame, settings: Settings) -> PredictionTask:
    """Build the bounce prediction task from features known at entry. The baseline is the channel's bounce rate."""
    categorical_cols = ("ch", "page_id", "item_type", "is_new", "is_guest")
    entries = classify_entries(pages, settings.bounce_timeout_ms).withColumns(
        {
            "bounced": col("outcome").isNotNull(),
            "is_guest": coalesce("uid", lit("")) == "",
        }
    )
    train_df, test_df = split_train_test(
        materialize(entries.select("seq", "ts", "bounced", *categorical_cols)), settings
    )

    bounce_rate = avg(col("bounced").cast("double"))
    test_with_baseline = join_null_safe(
        test_df,
        train_df.groupBy("ch").agg(bounce_rate.alias("baseline")),
        ["ch"],
        "left",
    )
    baseline = coalesce("baseline", train_df.agg(bounce_rate).scalar(), lit(0.0))
    return PredictionTask(
        train_df,
        test_with_baseline.withColumn("baseline", baseline),
        "bounced",
        categorical_cols,
    )


def build_payment_task(
    orders: DataFrame, payments: DataFrame, users: DataFrame, settings: Settings
) -> PredictionTask:
    """Build the payment prediction task from features known at order time. The baseline ranks cheaper orders higher."""
    amount = coalesce(col("total_amount").cast("double"), lit(0.0))
    categorical_features = {
        "lacks_amount": col("total_amount").isNull(),
        "has_coupon": col("coupon_reduce_amount") > 0,
        "has_activity": col("activity_reduce_amount") > 0,
        "user_level": col("user_level"),
    }
    paid_orders = payments.select(col("order_id").alias("id")).distinct()
    placed_orders = deduplicate_with_date(orders).withColumnRenamed("id", "order_id")
    placed_orders = lookup(placed_orders, paid_orders, "order_id", {"paid": lit(True)})
    examples = lookup(
        placed_orders, users, "user_id", {"user_level": "user_level"}
    ).select(
        "order_id",
        to_epoch_ms(col("create_time"), settings.time_zone).alias("ts"),
        col("paid").isNotNull().alias("paid"),
        amount.alias("amount"),
        (0.0 - amount).alias("baseline"),
        *(value.alias(name) for name, value in categorical_features.items()),
    )
    return PredictionTask(
        *split_train_test(materialize(examples), settings),
        "paid",
        tuple(categorical_features),
        ("amount",),
    )
