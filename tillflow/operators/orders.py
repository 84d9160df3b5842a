"""Join orders, order lines and payments into wide records.

The joins require event-time columns: `prepare_orders`, `prepare_order_lines` and `prepare_payments`
add `order_at`, `line_at` and `paid_at`, on which a streaming job sets its watermarks.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct, when

from tillflow import schemas
from tillflow.codes import ORDER_STATUSES
from tillflow.functions.documents import prevent_inlining
from tillflow.functions.times import (
    extract_date,
    event_time_or_fallback,
    extract_hour,
    is_valid_time,
    to_epoch_ms,
    parse_local_timestamp,
    today,
)
from tillflow.operators.enrichment import (
    DimensionLoader,
    enrich_province,
    enrich_sku,
    enrich_user,
)
from tillflow.operators.joins import coalesce_fields, interval_join
from tillflow.operators.rows import conform_to_schema, first_per_key
from tillflow.settings import Settings

_ORDER_FIELDS = (
    "coupon_reduce_amount",
    "activity_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "total_amount",
    "user_id",
)
_LINE_FIELDS = ("sku_id", "sku_name", "order_price", "sku_num")
_SPLIT_AMOUNTS = ("split_activity_amount", "split_coupon_amount", "split_total_amount")


def with_order_time_fields(orders: DataFrame, time_zone: str) -> DataFrame:
    """Add `create_date`, `create_hour` and `create_ts`, all null if `create_time` is invalid."""
    create_time = col("create_time")
    valid_create_time = when(is_valid_time(create_time), create_time)
    return orders.withColumns(
        {
            "create_date": extract_date(valid_create_time),
            "create_hour": extract_hour(valid_create_time),
            "create_ts": to_epoch_ms(create_time, time_zone),
        }
    )


def deduplicate_with_date(df: DataFrame) -> DataFrame:
    """Keep the first order or payment row per `id`, drop those with an invalid `create_time` and add the date `dt`."""
    deduplicated = first_per_key(df, "id").filter(is_valid_time(col("create_time")))
    return deduplicated.withColumn("dt", extract_date("create_time"))


def with_created_at(df: DataFrame, output_column: str, time_zone: str) -> DataFrame:
    """Parse `create_time` into a timestamp in `output_column`, dropping rows where it is invalid."""
    timestamped = df.withColumn(
        output_column,
        prevent_inlining(parse_local_timestamp(col("create_time"), time_zone)),
    )
    return timestamped.filter(col(output_column).isNotNull())


def prepare_orders(orders: DataFrame, time_zone: str) -> DataFrame:
    """Select the order columns used in wide records and add the event time `order_at`."""
    id_columns = col("id").alias("order_id"), col("seq").alias("order_seq")
    return with_created_at(orders, "order_at", time_zone).select(
        *id_columns,
        "province_id",
        "order_status",
        "create_time",
        *_ORDER_FIELDS,
        "order_at",
    )


def prepare_order_lines(order_lines: DataFrame, time_zone: str) -> DataFrame:
    """Select the order line columns used in wide records and add the event time `line_at`."""
    id_columns = col("id").alias("detail_id"), col("seq").alias("line_seq")
    return with_created_at(order_lines, "line_at", time_zone).select(
        *id_columns, "order_id", *_LINE_FIELDS, *_SPLIT_AMOUNTS, "line_at"
    )


def prepare_payments(payments: DataFrame, time_zone: str) -> DataFrame:
    """Select the payment columns used in wide records and add `paid_at`: event time, falling back to ingest time."""
    return payments.select(
        col("id").alias("payment_id"),
        "order_id",
        "subject",
        "payment_type",
        col("create_time").alias("payment_create_time"),
        "callback_time",
        "user_id",
        "total_amount",
        event_time_or_fallback(col("create_time"), col("ingest_time"), time_zone).alias(
            "paid_at"
        ),
    )


def join_order_lines(
    orders: DataFrame, order_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Join prepared order lines to prepared orders created within the configured time interval."""
    joined = interval_join(
        order_lines,
        orders,
        "order_id",
        "line_at",
        "order_at",
        -settings.line_late_ms,
        settings.line_early_ms,
        lanes=settings.join_lanes,
        position="line_seq",
    )
    return joined.drop("line_at").withColumns(
        {
            "create_date": extract_date("create_time"),
            "create_hour": extract_hour("create_time"),
        }
    )


def build_sold_lines(
    orders: DataFrame, order_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Prepare and join orders and order lines, without dimension enrichment."""
    time_zone = settings.time_zone
    return join_order_lines(
        prepare_orders(orders, time_zone),
        prepare_order_lines(order_lines, time_zone),
        settings,
    )


def order_wide(
    sold_lines: DataFrame, load_dimension: DimensionLoader, settings: Settings
) -> DataFrame:
    """Enrich sold lines with the enabled user, province and product lookups, keeping unmatched rows."""
    if "province" in settings.lookups:
        sold_lines = enrich_province(sold_lines, load_dimension("base_province"))
    if "user" in settings.lookups:
        as_of = today(settings.clock_ms, settings.time_zone)
        sold_lines = enrich_user(sold_lines, load_dimension("user_info"), as_of)
    if "product" in settings.lookups:
        sold_lines = enrich_sku(sold_lines, load_dimension)
    return conform_to_schema(sold_lines, schemas.ORDER_WIDE)


def join_payments(
    orders: DataFrame,
    payments: DataFrame,
    settings: Settings,
    how: str = "inner",
    position: str | None = None,
) -> DataFrame:
    """Join rows with the event time `order_at` to prepared payments made within the payment deadline."""
    return interval_join(
        orders,
        payments,
        "order_id",
        "order_at",
        "paid_at",
        -settings.payment_early_ms,
        settings.payment_late_ms,
        how,
        settings.join_lanes,
        position,
    )


def payment_wide(
    sold_lines: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Join prepared payments to their sold lines, taking `user_id` and `total_amount` from the payment."""
    order_lines = sold_lines.drop("user_id", "total_amount").withColumnRenamed(
        "create_time", "order_create_time"
    )
    return conform_to_schema(
        join_payments(order_lines, payments, settings), schemas.PAYMENT_WIDE
    )


def find_unpaid_orders(
    orders: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Return prepared order rows in unpaid status that have no payment within the deadline."""
    pending_orders = orders.filter(
        col("order_status") == ORDER_STATUSES["unpaid"]
    ).select(
        col("order_seq").alias("seq"),
        "order_id",
        "user_id",
        "total_amount",
        "create_time",
        "order_at",
    )
    # Stream-stream anti joins are unsupported, so use a left join and keep the unmatched rows.
    joined = join_payments(
        pending_orders, payments.select("order_id", "paid_at"), settings, "left", "seq"
    )
    return joined.filter(col("paid_at").isNull()).drop("order_at", "paid_at")


def backfill_latest_lines(sold_lines: DataFrame) -> DataFrame:
    """Return the latest row for each order line, filling null fields from its earliest row.

    Order updates arrive with only some fields populated. The order ID, province and
    split amounts are never backfilled.
    """
    arrival_order = struct("order_seq", "line_seq")
    backfill_fields = (
        "order_status",
        "create_time",
        "create_date",
        *_ORDER_FIELDS,
        *_LINE_FIELDS,
    )
    record = struct("order_id", "province_id", *backfill_fields, *_SPLIT_AMOUNTS)
    latest_and_earliest = sold_lines.groupBy("detail_id").agg(
        max_by(record, arrival_order).alias("newest"),
        min_by(record, arrival_order).alias("oldest"),
    )
    return latest_and_earliest.select(
        "detail_id",
        "newest.order_id",
        "newest.province_id",
        *coalesce_fields(col("newest"), col("oldest"), backfill_fields),
        *(f"newest.{name}" for name in _SPLIT_AMOUNTS),
    )
