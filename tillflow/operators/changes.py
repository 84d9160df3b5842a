"""Conversion of a raw change data capture (CDC) feed into uniform envelopes and derived views."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    get,
    inline,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.codes import CHANGE_TYPES
from tillflow.functions.documents import (
    prevent_inlining,
    encode_json,
    cast_field,
    cast_fields,
    parse_row_image,
)
from tillflow.functions.times import parse_local_timestamp
from tillflow.operators.rows import conform_to_schema, repartition_if_needed
from tillflow.settings import Settings


def select_changes(
    feed: DataFrame, settings: Settings, tables: Sequence[str] = ()
) -> DataFrame:
    """Filter a raw feed to the changes to capture, adding `database`, `tableName` and `type`.

    The feed's `topic` is `server.database.table`. Heartbeats and unknown operations are skipped.
    If provided, `tables` overrides `settings.tables`.
    """
    topic_parts = split("topic", r"\.")
    type_by_op = create_map(
        *(lit(value) for pair in CHANGE_TYPES.items() for value in pair)
    )
    changes = feed.filter(col("op").isin(*CHANGE_TYPES)).withColumns(
        {
            "database": get(topic_parts, 1),
            "tableName": get(topic_parts, 2),
            "type": type_by_op[col("op")],
        }
    )
    table = col("tableName")
    included_tables = tables or settings.tables
    changes = changes.filter(
        (col("database") == settings.database)
        & (table.isin(*included_tables) if included_tables else table.isNotNull())
    )
    if settings.after_seq is not None:
        changes = changes.filter(col("seq") > settings.after_seq)
    return changes


def deduplicate_changes(
    changes: DataFrame, watermark_delay_ms: int | None = None
) -> DataFrame:
    """Deduplicate changes by `seq`. On a stream, a watermark bounds the state but drops late changes."""
    if changes.isStreaming and watermark_delay_ms is not None:
        watermarked = changes.withWatermark(
            "commit_time", f"{watermark_delay_ms} milliseconds"
        )
        return watermarked.dropDuplicatesWithinWatermark(["seq"])
    return changes.dropDuplicates(["seq"])


def to_envelopes(changes: DataFrame) -> DataFrame:
    """Convert selected changes to envelopes. Parsed row images omit nulls and are empty when missing."""
    images = {
        side: parse_row_image(col(f"{side}_json")) for side in ("before", "after")
    }
    return changes.withColumns(images).select(*schemas.ENVELOPE.names)


def capture_changes(
    feed: DataFrame, settings: Settings, tables: Sequence[str] = ()
) -> DataFrame:
    """Filter and deduplicate a raw feed, returning the changes as envelopes."""
    selected = select_changes(feed, settings, tables)
    deduplicated = deduplicate_changes(selected, settings.redelivery_horizon_ms)
    return to_envelopes(
        deduplicated if feed.isStreaming else repartition_if_needed(deduplicated)
    )


def is_delete() -> Column:
    """Return a predicate that matches delete envelopes."""
    return col("type").eqNullSafe("delete")


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Filter out delete envelopes."""
    return changes.filter(~is_delete())


def row_image() -> Column:
    """Return the `before` image for deletes and the `after` image otherwise."""
    return when(is_delete(), col("before")).otherwise(col("after"))


def with_row_id(changes: DataFrame) -> DataFrame:
    """Add the row's `image` and `id`, dropping envelopes without an integer id."""
    return (
        changes.withColumn("image", prevent_inlining(row_image()))
        .withColumn("id", cast_field(col("image"), "id", schemas.LONG))
        .filter(col("id").isNotNull())
    )


def filter_after_snapshot(changes: DataFrame, settings: Settings) -> DataFrame:
    """Keep changes committed at or after the snapshot time, which the seed tables do not yet contain."""
    if settings.snapshot_time is None:
        raise ValueError("snapshot_time must say when the seed tables were copied")
    cutoff = parse_local_timestamp(lit(settings.snapshot_time), settings.time_zone)
    return changes.filter(col("commit_time") >= cutoff)


def snapshot_to_changes(snapshot: DataFrame, database: str, table: str) -> DataFrame:
    """Convert a table snapshot to insert envelopes with `seq` 0."""
    inserts = repartition_if_needed(snapshot).select(
        lit(0).cast("bigint").alias("seq"),
        lit(database).alias("database"),
        lit(table).alias("tableName"),
        lit("insert").alias("type"),
        parse_row_image(encode_json(*snapshot.columns)).alias("after"),
        create_map().cast(schemas.ROW_IMAGE).alias("before"),
    )
    return conform_to_schema(inserts, schemas.ENVELOPE)


def to_retract_stream(
    changes: DataFrame, schema: StructType, key_col: str = "id"
) -> DataFrame:
    """Convert one table's changes to typed rows flagged `is_add`; an update emits a retraction, then an addition."""
    change_type = col("type")
    retraction = struct(lit(False).alias("is_add"), *cast_fields(col("before"), schema))
    addition = struct(lit(True).alias("is_add"), *cast_fields(col("after"), schema))
    records = array(
        when(change_type.isin("update", "delete"), retraction),
        when(change_type != "delete", addition),
    )
    return changes.select("seq", inline(records)).filter(col(key_col).isNotNull())
