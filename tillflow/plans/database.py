"""Batch jobs for the business database's change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillflow.functions.documents import cast_field
from tillflow.operators import history
from tillflow.operators.changes import (
    capture_changes,
    with_row_id,
    filter_after_snapshot,
)
from tillflow.operators.rows import repartition_if_needed
from tillflow.plans.layers import ChangeRouter
from tillflow.plans.restart import once, once_from_raw
from tillflow.sinks.dimension_store import TableMetadata
from tillflow.sources.topics import BACKFILL
from tillflow.warehouse import Warehouse

# Sequence number for a dimension's seed rows, lower than that of any change event.
_SEED_SEQ = -(2**63)


@once_from_raw
def ingest_changes(house: Warehouse) -> None:
    """Publish the raw change feed as normalized CDC envelopes."""
    house.topic("change_envelopes").append(
        capture_changes(house.read("db_changes"), house.settings)
    )


def ensure_dim_tables(house: Warehouse) -> None:
    """Create the dimension tables required by the routing rules, leaving existing tables unchanged."""
    ChangeRouter(house).ensure_tables(house.read("rule_changes"))


@once
def route_database(house: Warehouse) -> None:
    """Route each change to the fact topic or dimension table specified by its rule."""
    ChangeRouter(house).publish(house.changes().read(), BACKFILL)


def upsert_dimensions(house: Warehouse) -> None:
    """Load the configured seed tables as dimensions, then merge in subsequent inserts and updates."""
    if not house.settings.tables:
        raise ValueError("tables must name the dimensions to maintain")
    store = house.dimension_store()
    change_feed = filter_after_snapshot(house.read("db_changes"), house.settings)
    for name in house.settings.tables:
        table, seed = f"dim_{name}", house.seed(name)
        store.create(TableMetadata(table, seed.columns))
        store.upsert_into(
            table, repartition_if_needed(seed).withColumn("seq", lit(_SEED_SEQ))
        )

        changes = capture_changes(change_feed, house.settings, [name]).filter(
            col("type").isin("insert", "update")
        )
        values = (
            cast_field(col("image"), column).alias(column)
            for column in seed.columns
            if column != "id"
        )
        store.upsert_into(table, with_row_id(changes).select("seq", "id", *values))


def read_sku_price_events(house: Warehouse) -> DataFrame:
    """Return SKU price events from the seed table and subsequent changes."""
    change_feed = filter_after_snapshot(house.read("db_changes"), house.settings)
    return history.build_price_events(
        house.seed("sku_info"),
        capture_changes(change_feed, house.settings, ["sku_info"]),
    )


@once_from_raw
def sku_price_history(house: Warehouse) -> None:
    """Write each SKU's price history as validity intervals."""
    house.topic("sku_price_history").append(
        history.build_price_history(read_sku_price_events(house))
    )
