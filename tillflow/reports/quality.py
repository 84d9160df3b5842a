"""Data quality reports on invalid input and on rows lost to watermarks and join tolerances."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    unix_millis,
    when,
)

from tillflow.functions.documents import to_string_map
from tillflow.functions.numbers import money_total
from tillflow.functions.times import (
    interval_from_ms,
    floor_ms,
    format_local_date,
    to_epoch_ms,
    parse_local_timestamp,
)
from tillflow.operators.changes import with_row_id
from tillflow.operators.enrichment import DimensionLoader
from tillflow.operators.joins import lookup
from tillflow.operators.orders import prepare_payments
from tillflow.operators.rows import prepare_for_skew_join, first_per_key, union_all
from tillflow.operators.sequences import (
    running_max,
    reverse_running_min,
    with_previous,
    with_running_aggregates,
)
from tillflow.schemas import LONG, MONEY_TOTAL
from tillflow.settings import SECOND_MS, Settings
from tillflow.storage import materialize

_PRODUCT_LOOKUPS = {
    "spu_info": "spu_id",
    "base_trademark": "tm_id",
    "base_category3": "category3_id",
}
_MISSES_TYPE = "array<struct<dim_table: string, missing_id: bigint>>"


def summarise_log_quality(log: DataFrame, time_zone: str) -> DataFrame:
    """Count parsed log lines, and duplicates of earlier lines, per ingestion date and verdict."""
    ingest_date = format_local_date(unix_millis("ingest_time"), time_zone).alias("dt")
    payload_counts = log.groupBy(
        unhex(sha2("payload", 256)).alias("digest"), "verdict", ingest_date
    ).agg(count("*").alias("line_ct"), F.min("seq").alias("seq"))
    # Each payload has one row per day at this point, regardless of its duplicate count.
    has_first_occurrence = col("seq") == F.min("seq").over(Window.partitionBy("digest"))
    return (
        payload_counts.withColumn(
            "resent_ct", col("line_ct") - has_first_occurrence.cast("int")
        )
        .groupBy("dt", "verdict")
        .agg(F.sum("line_ct").alias("line_ct"), F.sum("resent_ct").alias("resent_ct"))
        .withColumn(
            "day_share",
            col("line_ct") / F.sum("line_ct").over(Window.partitionBy("dt")),
        )
    )


def late_rows(
    events: Mapping[str, DataFrame],
    delays_ms: Mapping[str, Sequence[int]],
    settings: Settings,
) -> DataFrame:
    """Count late rows per table, candidate watermark delay and day.

    A row's `front` is the maximum event time seen up to its arrival, and the watermark is `front`
    minus the delay. `behind_ct` counts rows older than the watermark, and `closed_ct` counts rows
    whose window ends at or before it.
    """
    time_zone = settings.time_zone
    ts = col("ts")
    table_name = col("table_name")

    def select_event_times(table: str, df: DataFrame) -> DataFrame:
        event_time = (
            ts if "ts" in df.columns else to_epoch_ms(col("create_time"), time_zone)
        )
        return df.select(lit(table).alias("table_name"), "seq", event_time.alias("ts"))

    event_times = union_all(
        select_event_times(table, df) for table, df in events.items()
    )
    with_max_event_time = with_running_aggregates(
        event_times, ["table_name"], ["seq"], front=running_max(ts)
    )
    delays = coalesce(
        *(when(table_name == table, lit(list(ms))) for table, ms in delays_ms.items())
    )
    watermark = col("front") - col("delay_ms")
    window_end = floor_ms(ts, settings.window_ms) + settings.window_ms
    return (
        with_max_event_time.filter(ts.isNotNull())
        .withColumn("dt", format_local_date(ts, time_zone))
        .withColumn("delay_ms", explode(delays.cast("array<bigint>")))
        .groupBy(table_name, "delay_ms", "dt")
        .agg(
            count("*").alias("row_ct"),
            count_if(ts < watermark).alias("behind_ct"),
            count_if(window_end <= watermark).alias("closed_ct"),
            F.max(col("front") - ts).alias("max_lag_ms"),
        )
    )


def find_unmatched_order_lines(
    orders: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Return unmatched order lines with the reason and the time gap to the nearest order row.

    Orders and lines are unioned into one timeline per order ID, so each line is compared only
    with the previous and next order rows.
    """
    at_ms, is_line = col("at_ms"), col("is_line")
    event_time = to_epoch_ms(col("create_time"), settings.time_zone).alias("at_ms")
    line_columns = [
        "seq",
        col("id").alias("detail_id"),
        "order_id",
        "split_total_amount",
    ]
    timeline = materialize(
        union_all(
            [
                lines.select(*line_columns, event_time, lit(True).alias("is_line")),
                orders.select(
                    "seq",
                    col("id").alias("order_id"),
                    event_time,
                    lit(False).alias("is_line"),
                ),
            ]
        )
    )
    order_time = when(~is_line, at_ms)
    order_marker = when(~is_line, True)
    with_adjacent_orders = with_running_aggregates(
        timeline,
        ["order_id"],
        ["at_ms", "is_line", "seq"],
        previous_ms=running_max(order_time),
        next_ms=reverse_running_min(order_time),
        has_previous=running_max(order_marker),
        has_next=reverse_running_min(order_marker),
    )
    late_by_ms = at_ms - col("previous_ms")
    early_by_ms = col("next_ms") - at_ms
    is_matched = (late_by_ms <= settings.line_late_ms) | (
        early_by_ms <= settings.line_early_ms
    )
    gap_ms = least(late_by_ms, early_by_ms)
    reason = (
        when(coalesce("has_previous", "has_next").isNull(), "no_order")
        .when(at_ms.isNull(), "bad_line_time")
        .when(gap_ms.isNull(), "bad_order_time")
        .otherwise("out_of_range")
    )
    return with_adjacent_orders.filter(is_line & ~is_matched.eqNullSafe(True)).select(
        "seq",
        "detail_id",
        "order_id",
        "split_total_amount",
        reason.alias("reason"),
        (gap_ms / SECOND_MS).cast(LONG).alias("gap_seconds"),
    )


def reconcile_order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose total does not reconcile with their line amounts plus freight."""
    line_totals = (
        first_per_key(lines, "id")
        .groupBy(col("order_id").alias("id"))
        .agg(
            count("*").alias("line_ct"),
            money_total("split_total_amount").alias("line_amount"),
        )
    )
    line_amount = coalesce("line_amount", lit(0)).cast(MONEY_TOTAL)
    difference = col("total_amount") - line_amount - coalesce("feight_fee", lit(0))
    problem = (
        when(col("line_ct").isNull(), "no_lines")
        .when(col("total_amount").isNull(), "no_total")
        .when(difference != 0, "mismatch")
    )
    orders_with_totals = first_per_key(orders, "id").join(line_totals, "id", "left")
    return orders_with_totals.filter(problem.isNotNull()).select(
        col("id").alias("order_id"),
        "total_amount",
        coalesce("line_ct", lit(0)).alias("line_ct"),
        line_amount.alias("line_amount"),
        difference.cast(MONEY_TOTAL).alias("difference"),
        problem.alias("problem"),
    )


def reconcile_order_payments(
    orders: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Return the payment status and amounts for every order ID in either table."""
    unique_orders = first_per_key(orders, "id").select(
        col("id").alias("order_id"),
        col("total_amount").alias("order_amount"),
        parse_local_timestamp(col("create_time"), settings.time_zone).alias("order_at"),
        lit(True).alias("is_order"),
    )
    order_at = col("order_at")
    within_tolerance = col("paid_at").between(
        order_at - interval_from_ms(settings.payment_early_ms),
        order_at + interval_from_ms(settings.payment_late_ms),
    )
    order_payments = (
        prepare_payments(first_per_key(payments, "id"), settings.time_zone)
        .filter(col("order_id").isNotNull())
        .join(
            prepare_for_skew_join(unique_orders.select("order_id", order_at)),
            "order_id",
            "left",
        )
        .select(
            "order_id", "payment_id", "total_amount", within_tolerance.alias("in_time")
        )
    )
    pay_state = (
        when(count("is_order") == 0, "no_order")
        .when(count("payment_id") == 0, "unpaid")
        .when(bool_or("in_time"), "paid")
        .otherwise("paid_outside")
    )
    return (
        union_all([unique_orders, order_payments])
        .groupBy("order_id")
        .agg(
            pay_state.alias("pay_state"),
            count("payment_id").alias("payment_ct"),
            F.max("order_amount").alias("order_amount"),
            money_total("total_amount").alias("paid_amount"),
        )
        .withColumn(
            "difference", (col("paid_amount") - col("order_amount")).cast(MONEY_TOTAL)
        )
    )


def find_missing_dimension_keys(
    sales: DataFrame, load_dimension: DimensionLoader
) -> DataFrame:
    """Return the keys that fail dimension lookups for order lines, with the affected sales."""
    products = load_dimension("sku_info").withColumn(
        "misses", array().cast(_MISSES_TYPE)
    )
    for dim_table, join_key in _PRODUCT_LOOKUPS.items():
        products = _record_lookup_miss(
            products, load_dimension(dim_table), dim_table, join_key
        )
    with_misses = sales.withColumn("misses", array().cast(_MISSES_TYPE))
    with_misses = _record_lookup_miss(
        with_misses, load_dimension("base_province"), "base_province", "province_id"
    )
    with_misses = _record_lookup_miss(
        with_misses, load_dimension("user_info"), "user_info", "user_id"
    )
    with_misses = _record_lookup_miss(with_misses, products, "sku_info", "sku_id")
    return (
        with_misses.select("order_id", "split_total_amount", inline("misses"))
        .groupBy("dim_table", "missing_id")
        .agg(
            count("*").alias("row_ct"),
            count_distinct("order_id").alias("order_ct"),
            money_total("split_total_amount").alias("amount"),
        )
    )


def _record_lookup_miss(
    df: DataFrame, dimension: DataFrame, dim_table: str, join_key: str
) -> DataFrame:
    """Append an unmatched join key to `misses`, or else the matched dimension row's own misses."""
    inherited_misses = (
        col("misses") if "misses" in dimension.columns else array().cast(_MISSES_TYPE)
    )
    miss = array(
        struct(lit(dim_table).alias("dim_table"), col(join_key).alias("missing_id"))
    )
    joined = lookup(df, dimension, join_key, {"_inherited": inherited_misses})
    return joined.withColumn(
        "misses", concat("misses", coalesce("_inherited", miss))
    ).drop("_inherited")


def detect_change_feed_gaps(changes: DataFrame) -> DataFrame:
    """Return CDC events inconsistent with their row's previous event, indicating a lost change."""

    def hash_row_image(image_column: str) -> Column:
        fields = sort_array(map_entries(to_string_map(col(image_column))))
        return unhex(sha2(to_json(fields), 256)).alias(image_column)

    hashed_changes = materialize(
        with_row_id(changes).select(
            "seq",
            col("tableName").alias("table_name"),
            "id",
            "type",
            hash_row_image("before"),
            hash_row_image("after"),
        )
    )
    previous = struct("seq", "type", "after")
    change_type = col("type")
    was_deleted = col("previous.type") == "delete"
    requires_existing_row = change_type.isin("update", "delete")
    problem = (
        when((change_type == "insert") & ~was_deleted, "insert_of_live_row")
        .when(requires_existing_row & was_deleted, "change_after_delete")
        .when(
            requires_existing_row & (col("before") != col("previous.after")),
            "before_mismatch",
        )
    )
    return (
        with_previous(hashed_changes, ["table_name", "id"], ["seq"], previous=previous)
        .filter(problem.isNotNull())
        .select(
            "seq",
            "table_name",
            "id",
            col("previous.seq").alias("previous_seq"),
            problem.alias("problem"),
        )
    )
