"""Streaming jobs that maintain dashboard tables. Late rows update the results and are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_millis,
    when,
)

from tillflow.functions.documents import cast_fields
from tillflow.functions.numbers import money_total, total
from tillflow.functions.times import extract_date, epoch_ms_to_timestamp, is_valid_time
from tillflow.operators import changes
from tillflow.operators.product_stats import click_measures
from tillflow.operators.rows import join_null_safe, last_per_key, top_per_key, union_all
from tillflow.operators.windows import with_window_bounds
from tillflow.schemas import BOOLEAN, INT, LONG, MONEY_TOTAL, TEXT, build_schema
from tillflow.session import cached
from tillflow.settings import HOUR_MS, MINUTE_MS
from tillflow.sinks.daily_totals import DailyTotals
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming import firsts
from tillflow.streaming.job import Consumer, StreamJob
from tillflow.warehouse import Warehouse

_CART_FIELDS = build_schema(sku_id=LONG, user_id=LONG, sku_num=LONG)
_CART_ROW = build_schema(_CART_FIELDS, id=LONG, seq=LONG, is_deleted=BOOLEAN)
_CART_COUNTS = ("cart_ct", "user_ct", "sku_num")
_CART_USER_KEYS = ("sku_id", "user_id")
_CART_USER_STATE = build_schema(
    sku_id=LONG, user_id=LONG, cart_ct=LONG, seq=LONG, is_deleted=BOOLEAN
)


def revenue_table(house: Warehouse) -> DailyTotals:
    """Return the table of orders, revenue and distinct buyers per day and province."""
    return DailyTotals(
        house.folder("running_revenue"),
        build_schema(
            province_id=LONG,
            user_id=LONG,
            order_ct=LONG,
            order_amount=MONEY_TOTAL,
            last_order_time=TEXT,
        ),
        group="province_id",
        member="user_id",
        measures={
            "order_ct": total,
            "order_amount": money_total,
            "last_order_time": F.max,
        },
    )


def running_revenue(house: Warehouse) -> StreamJob:
    """Maintain order counts and revenue per day and province, using the first version of each order."""
    consumer = Consumer(house, "running_revenue")
    table = revenue_table(house)
    orders = consumer.subscribe(house.orders())
    create_time = col("create_time")
    measures = orders.filter(is_valid_time(create_time)).select(
        "seq",
        extract_date(create_time).alias("dt"),
        "province_id",
        "user_id",
        lit(1).alias("order_ct"),
        col("total_amount").alias("order_amount"),
        create_time.alias("last_order_time"),
    )
    measures_with_markers = firsts.union_with_first_seen(measures, orders, "id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.load(firsts.first_rows(batch_df), batch_id)

    return StreamJob(consumer, measures_with_markers, write_batch, "update")


def trending_table(house: Warehouse) -> KeyedTable:
    """Return the table of the most clicked products per sliding window."""
    schema = build_schema(
        window_ms=LONG,
        stt=TEXT,
        edt=TEXT,
        rank_no=INT,
        sku_id=LONG,
        click_ct=LONG,
        seq=LONG,
    )
    return KeyedTable(house.folder("trending_skus"), schema, ["window_ms", "rank_no"])


def trending_skus(
    house: Warehouse,
    size_ms: int = HOUR_MS,
    slide_ms: int = 10 * MINUTE_MS,
    places: int = 3,
) -> StreamJob:
    """Maintain the top N products by clicks per window (by default one hour, sliding every ten minutes).

    Counts only increase, so a window's new top N comes from its previous top N and the products
    updated in the batch. No other counts need to be read.
    """
    consumer = Consumer(house, "trending_skus")
    ranking_table = trending_table(house)
    window = F.window(
        "event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds"
    )
    clicks = click_measures(consumer.subscribe(house.pages())).withColumn(
        "event_time", epoch_ms_to_timestamp(col("ts"))
    )
    if house.settings.trending_horizon_ms is not None:
        consumer.count_late(clicks, "event_time", slide_ms)
        clicks = clicks.withWatermark(
            "event_time", f"{house.settings.trending_horizon_ms} milliseconds"
        )
    click_counts = (
        clicks.groupBy(window, "sku_id")
        .agg(count("*").alias("click_ct"))
        .select(unix_millis("window.start").alias("window_ms"), "sku_id", "click_ct")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_top_n = ranking_table.read(
            matching=batch_df.select("window_ms").distinct()
        )
        candidates = (
            batch_df.unionByName(previous_top_n.select(*batch_df.columns))
            .groupBy("window_ms", "sku_id")
            .agg(F.max("click_ct").alias("click_ct"))
        )
        ranked_df = top_per_key(
            candidates, ["window_ms"], [desc("click_ct"), "sku_id"], places, "rank_no"
        )
        result_df = with_window_bounds(ranked_df, size_ms, house.settings.time_zone)
        ranking_table.merge(
            result_df.withColumn("seq", lit(batch_id).cast(LONG)),
            batch_id,
            is_combined=True,
        )

    return StreamJob(consumer, click_counts, write_batch, "update")


def cart_totals_table(house: Warehouse) -> KeyedTable:
    """Return the table of cart row counts, distinct users and units for each product currently in a cart."""
    schema = build_schema(
        sku_id=LONG,
        cart_ct=LONG,
        user_ct=LONG,
        sku_num=LONG,
        seq=LONG,
        is_deleted=BOOLEAN,
    )
    return KeyedTable(
        house.folder("cart_totals"),
        schema,
        ["sku_id"],
        buckets=house.settings.table_buckets,
    )


def cart_totals(house: Warehouse) -> StreamJob:
    """Incrementally maintain cart totals per product, handling updates and deletes.

    Each batch looks up its cart rows in a replica table and applies the deltas between the new and stored
    versions to the counts per product and user, and to the totals. A missing or duplicate change therefore
    cannot make a total negative, and a batch reads only the buckets of the affected keys.
    """
    consumer = Consumer(house, "cart_totals")
    totals_table = cart_totals_table(house)
    buckets = house.settings.table_buckets
    cart_table = KeyedTable(
        consumer.folder / "cart_rows", _CART_ROW, ["id"], buckets=buckets
    )
    user_counts_table = KeyedTable(
        consumer.folder / "holders", _CART_USER_STATE, _CART_USER_KEYS, buckets=buckets
    )
    change_feed = changes.select_changes(
        consumer.subscribe(house.topic("db_changes")), house.settings, ["cart_info"]
    )
    cart_changes = changes.with_row_id(changes.to_envelopes(change_feed)).select(
        "id",
        "seq",
        changes.is_delete().alias("is_deleted"),
        *cast_fields(col("image"), _CART_FIELDS),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def upsert_counts(table: KeyedTable, counts: DataFrame) -> None:
            metadata_cols = {
                "seq": lit(batch_id).cast(LONG),
                "is_deleted": col("cart_ct") == 0,
            }
            table.merge(counts.withColumns(metadata_cols), batch_id, is_combined=True)

        existing_df = cart_table.read(
            matching=batch_df.select("id"), with_deleted=True
        ).select("id", struct("*").alias("old"))
        is_newer = col("old").isNull() | (col("seq") > col("old.seq"))
        with (
            cached(
                last_per_key(batch_df, "id")
                .join(existing_df, "id", "left")
                .filter(is_newer)
            ) as updates,
            cached(_compute_cart_deltas(updates, user_counts_table)) as deltas,
        ):
            # Write each table after those derived from it, so a retried batch still reads it unchanged.
            combined_df = union_all(
                [deltas, totals_table.read(matching=deltas.select("sku_id"))]
            )
            upsert_counts(
                totals_table,
                combined_df.groupBy("sku_id").agg(
                    *(total(name).alias(name) for name in _CART_COUNTS)
                ),
            )
            upsert_counts(
                user_counts_table,
                deltas.select(*_CART_USER_KEYS, col("held").alias("cart_ct")),
            )
            cart_table.merge(updates, batch_id, is_combined=True)

    return StreamJob(consumer, cart_changes, write_batch)


def _compute_cart_deltas(
    updates: DataFrame, user_counts_table: KeyedTable
) -> DataFrame:
    """Compute the deltas to the totals per product and user, with the updated cart row count in `held`."""
    versions_by_sign = {1: updates, -1: updates.select("old.*")}
    deltas = (
        union_all(
            df.filter(~col("is_deleted") & col("sku_id").isNotNull()).select(
                *_CART_USER_KEYS,
                lit(sign).alias("cart_ct"),
                (sign * col("sku_num")).alias("sku_num"),
            )
            for sign, df in versions_by_sign.items()
        )
        .groupBy(*_CART_USER_KEYS)
        .agg(total("cart_ct").alias("cart_ct"), total("sku_num").alias("sku_num"))
    )
    existing_df = user_counts_table.read(
        matching=deltas.select(*_CART_USER_KEYS)
    ).select(*_CART_USER_KEYS, col("cart_ct").alias("before"))
    old_count = coalesce("before", lit(0))
    new_count = old_count + col("cart_ct")
    user_delta = when(
        col("user_id").isNotNull(),
        (new_count > 0).cast(LONG) - (old_count > 0).cast(LONG),
    )
    return join_null_safe(deltas, existing_df, _CART_USER_KEYS, "left").withColumns(
        {"held": new_count, "user_ct": user_delta}
    )
