"""Streaming jobs that process the business database's change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillflow import schemas
from tillflow.functions.documents import to_string_map
from tillflow.operators import changes
from tillflow.operators.rows import union_all
from tillflow.plans.layers import ChangeRouter
from tillflow.schemas import BOOLEAN, LONG, TEXT, TEXT_FIELDS, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.topics import batch_segment
from tillflow.streaming.job import Consumer, StreamJob, make_append_writer
from tillflow.warehouse import Warehouse


def ingest_changes(house: Warehouse) -> StreamJob:
    """Deduplicate the raw change feed and publish it as normalized JSON envelopes."""
    consumer = Consumer(house, "ingest_changes")
    envelopes = changes.capture_changes(
        consumer.subscribe(house.topic("db_changes")), house.settings
    )
    return StreamJob(
        consumer, envelopes, make_append_writer(house.topic("change_envelopes"))
    )


def snapshot_then_changes(house: Warehouse) -> StreamJob:
    """Publish an initial snapshot of the configured tables, followed by their incremental changes.

    The snapshot is published once, during job setup, so it precedes all changes.
    """
    consumer = Consumer(house, "snapshot_then_changes")
    settings = house.settings
    if not settings.tables:
        raise ValueError("tables must name what to capture")
    change_feed = changes.filter_after_snapshot(
        consumer.subscribe(house.topic("db_changes")), settings
    )
    output_topic = house.topic("captured_rows")
    snapshot = union_all(
        changes.snapshot_to_changes(house.seed(table), settings.database, table)
        for table in settings.tables
    )
    output_topic.append(snapshot.withColumn("phase", lit("snapshot")))
    incremental_changes = changes.capture_changes(change_feed, settings).withColumn(
        "phase", lit("change")
    )
    return StreamJob(consumer, incremental_changes, make_append_writer(output_topic))


def trademark_updates(house: Warehouse) -> StreamJob:
    """Publish the trademark table as a typed stream of additions and retractions."""
    consumer = Consumer(house, "trademark_updates")
    change_feed = consumer.subscribe(house.topic("db_changes"))
    envelopes = changes.capture_changes(change_feed, house.settings, ["base_trademark"])
    updates = changes.to_retract_stream(envelopes, schemas.TRADEMARK)
    return StreamJob(
        consumer, updates, make_append_writer(house.topic("trademark_updates"))
    )


def route_database(house: Warehouse) -> StreamJob:
    """Route changes to fact topics and dimension tables, reloading the routing rules for each batch."""
    consumer = Consumer(house, "route_database")
    router = ChangeRouter(house)
    envelopes = changes.drop_deletes(consumer.subscribe(house.changes())).drop("before")
    return StreamJob(
        consumer,
        envelopes,
        lambda batch_df, batch_id: router.publish(batch_df, batch_segment(batch_id)),
    )


def mirror(house: Warehouse) -> KeyedTable:
    """Return the database replica, keyed by table name and id. It can be read while its job runs."""
    schema = build_schema(
        table_name=TEXT, id=LONG, seq=LONG, fields=TEXT_FIELDS, is_deleted=BOOLEAN
    )
    return KeyedTable(house.folder("mirror"), schema, ["table_name", "id"])


def mirror_database(house: Warehouse) -> StreamJob:
    """Maintain a replica of the database's current rows, with deletes applied.

    The merge keeps the highest `seq` per key, so the stream needs no deduplication state for redeliveries.
    """
    consumer = Consumer(house, "mirror_database")
    change_feed = changes.select_changes(
        consumer.subscribe(house.topic("db_changes")), house.settings
    )

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        return changes.with_row_id(changes.to_envelopes(batch_df)).select(
            col("tableName").alias("table_name"),
            "id",
            "seq",
            when(~changes.is_delete(), to_string_map(col("image"))).alias("fields"),
            changes.is_delete().alias("is_deleted"),
        )

    return StreamJob(consumer, change_feed, mirror(house).merge, parse=parse_batch)
