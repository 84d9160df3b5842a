"""Reconstruct table history from a snapshot and subsequent CDC events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    inline,
    lead,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from tillflow import schemas
from tillflow.codes import ORDER_STATUSES
from tillflow.functions.documents import cast_field, cast_fields
from tillflow.functions.numbers import to_amount
from tillflow.functions.times import local_date
from tillflow.operators.changes import drop_deletes, with_row_id, is_delete
from tillflow.operators.joins import as_of_join
from tillflow.operators.orders import with_created_at
from tillflow.operators.rows import union_all
from tillflow.operators.sequences import (
    running_sum,
    with_previous,
    with_running_aggregates,
)
from tillflow.storage import materialize


def build_price_events(skus: DataFrame, changes: DataFrame) -> DataFrame:
    """Combine the SKU snapshot and its changes into price events. Snapshot rows have a null `seq` and sort first."""
    snapshot_events = skus.select(
        col("id").alias("sku_id"),
        lit("snapshot").alias("price_source"),
        to_amount(col("price")).alias("price"),
    )
    change_events = with_row_id(changes).select(
        col("id").alias("sku_id"),
        "seq",
        "commit_time",
        when(is_delete(), "deleted").otherwise("change").alias("price_source"),
        when(~is_delete(), cast_field(col("image"), "price", schemas.MONEY)).alias(
            "price"
        ),
    )
    return materialize(union_all([snapshot_events, change_events]))


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per SKU and price period. Open periods have a null `valid_to_ms`."""
    is_active = col("price_source") != "deleted"
    was_active = col("was_live").eqNullSafe(True)
    lagged = with_previous(
        events, ["sku_id"], ["seq"], was_live=is_active, old_price=col("price")
    )
    is_unchanged = is_active & was_active & col("price").eqNullSafe(col("old_price"))
    transitions = materialize(
        lagged.filter((is_active | was_active) & ~is_unchanged).select(
            "sku_id",
            "seq",
            "price",
            unix_millis("commit_time").alias("at_ms"),
            is_active.alias("opens"),
            was_active.alias("closes"),
        )
    )
    opens_version = col("opens")
    version_count = col("opened")
    versioned = with_running_aggregates(
        transitions, ["sku_id"], ["seq"], opened=running_sum(opens_version.cast("int"))
    )

    def build_boundary(version: Column, is_start: bool) -> Column:
        return struct(
            version.cast("int").alias("version_no"), lit(is_start).alias("is_start")
        )

    boundaries = array(
        when(opens_version, build_boundary(version_count, True)),
        when(
            col("closes"),
            build_boundary(version_count - opens_version.cast("int"), False),
        ),
    )
    is_start = col("is_start")
    return (
        versioned.select("sku_id", "price", "at_ms", inline(boundaries))
        .filter(is_start.isNotNull())
        .groupBy("sku_id", "version_no")
        .agg(
            F.max(when(is_start, col("price"))).alias("price"),
            F.max(when(is_start, col("at_ms"))).alias("valid_from_ms"),
            F.max(when(~is_start, col("at_ms"))).alias("valid_to_ms"),
        )
    )


def with_list_price(
    order_lines: DataFrame, price_events: DataFrame, time_zone: str
) -> DataFrame:
    """Return order lines with the list price as of their creation time and the source of that price."""
    timestamped_lines = with_created_at(
        order_lines.select("seq", "sku_id", "create_time", "order_price"),
        "at",
        time_zone,
    )
    prices = price_events.withColumns(
        {"at": col("commit_time"), "listed": struct("seq", "price", "price_source")}
    )
    return as_of_join(timestamped_lines, prices, "sku_id", "at", "listed").select(
        "seq",
        "sku_id",
        "create_time",
        "order_price",
        col("listed.price").alias("list_price"),
        coalesce("listed.price_source", lit("unknown")).alias("price_source"),
    )


def build_order_status_timeline(changes: DataFrame) -> DataFrame:
    """Return one row per order with its latest status and the time it first reached each status."""
    status = col("status")
    status_events = with_row_id(drop_deletes(changes)).select(
        col("id").alias("order_id"),
        "seq",
        unix_millis("commit_time").alias("at_ms"),
        cast_field(col("image"), "order_status").alias("status"),
    )
    return status_events.groupBy("order_id").agg(
        max_by(status, "seq").alias("current_status"),
        count("*").alias("change_ct"),
        *(
            F.min(when(status == code, col("at_ms"))).alias(f"{name}_ms")
            for name, code in ORDER_STATUSES.items()
        ),
    )


def build_daily_poll_history(
    snapshot: DataFrame, changes: DataFrame, time_zone: str
) -> DataFrame:
    """Reconstruct the table state at each local midnight as validity ranges rather than daily copies.

    Each row is visible to daily polls from `first_poll` (inclusive) to `next_poll` (exclusive); a
    null date means unbounded. A change becomes visible at the first poll after its commit.
    """
    value_schema = schemas.build_schema(
        **{f.name: f.dataType for f in snapshot.schema if f.name != "id"}
    )
    change_versions = with_row_id(changes).select(
        "id",
        "seq",
        date_add(local_date(unix_millis("commit_time"), time_zone), 1).alias(
            "first_poll"
        ),
        is_delete().alias("is_deleted"),
        *cast_fields(col("image"), value_schema),
    )
    versions = union_all(
        [snapshot.withColumn("is_deleted", lit(False)), change_versions]
    )
    # Deduplicate to at most one row per key and day, however often the key changed.
    daily_versions = versions.groupBy("id", "first_poll").agg(
        F.max(struct("seq", "is_deleted", *value_schema.names)).alias("row")
    )
    version_window = Window.partitionBy("id").orderBy("first_poll")
    return (
        daily_versions.withColumns(
            {
                "row": F.max("row").over(version_window),
                "next_poll": lead("first_poll").over(version_window),
            }
        )
        .filter(~col("row.is_deleted"))
        .select(
            "id",
            "first_poll",
            "next_poll",
            *(f"row.{name}" for name in value_schema.names),
        )
    )
