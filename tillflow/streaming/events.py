"""Streaming jobs that process raw user events."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tillflow import schemas
from tillflow.functions.times import local_date
from tillflow.operators.allowlist import (
    allowlist_by_poll,
    allowlist_enrich,
    parse_user_events,
)
from tillflow.operators.changes import capture_changes, filter_after_snapshot
from tillflow.operators.history import build_daily_poll_history
from tillflow.session import SESSION_LOCK, run_concurrently
from tillflow.sinks.console import preview
from tillflow.sources.json_table import register_json_table
from tillflow.sources.polling import PolledTable
from tillflow.sources.topics import batch_segment
from tillflow.storage import Scratch
from tillflow.streaming.job import Consumer, StreamJob, make_append_writer
from tillflow.warehouse import Warehouse

_TIMED_EVENTS_SQL = """
    SELECT seq, userID AS user_id, eventTime AS event_time, eventType AS event_type,
           productID AS product_id, unix_millis(row_time) AS event_ms
    FROM user_event_stream
"""


def timed_events(house: Warehouse) -> StreamJob:
    """Register the user events as the SQL table `user_event_stream` and publish its typed rows."""
    consumer = Consumer(house, "timed_events")
    time_zone = house.settings.time_zone
    raw_events = consumer.subscribe(house.topic("user_events"))
    with SESSION_LOCK:
        register_json_table(
            raw_events, "user_event_stream", schemas.USER_EVENT, "eventTime", time_zone
        )
        events = house.spark.sql(_TIMED_EVENTS_SQL)
    return StreamJob(consumer, events, make_append_writer(house.topic("timed_events")))


def allowlisted_events(
    house: Warehouse, load_users: Callable[[], DataFrame] | None = None
) -> StreamJob:
    """Filter events against a periodically refreshed user allowlist, and publish invalid records separately.

    The allowlist defaults to the warehouse's user dimension; `load_users` can query a database instead.
    """
    consumer = Consumer(house, "allowlisted_events")
    settings = house.settings
    load_fn = load_users or (lambda: house.dimension("user_info"))
    users = PolledTable(
        lambda: load_fn().select("id", "user_name", "birthday"),
        consumer.folder / "users",
        settings.poll_interval_ms,
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        is_valid = col("verdict").isNull()
        segment = batch_segment(batch_id)
        allowlisted_df = allowlist_enrich(
            events.filter(is_valid), users.current(), house.today()
        )
        run_concurrently(
            house.spark,
            lambda: house.topic("allowlisted_events").append(allowlisted_df, segment),
            lambda: house.topic("bad_user_events").append(
                events.filter(~is_valid), segment
            ),
        )
        if settings.preview_rows:
            preview(
                allowlisted_df.select(*schemas.ALLOWLISTED_EVENT.names),
                "allowlisted",
                settings.preview_rows,
            )

    return StreamJob(
        consumer,
        consumer.subscribe(house.topic("user_events")),
        write_batch,
        parse=parse_user_events,
    )


def polled_events(house: Warehouse) -> StreamJob:
    """Keep events whose user was in the user table as of the last midnight before ingestion.

    The daily poll history is rebuilt from the change feed, so a backfill matches a live run. It is
    refreshed only when events are ingested on a later date than the change feed had reached.
    """
    consumer, settings = Consumer(house, "polled_events"), house.settings
    time_zone, scratch = settings.time_zone, Scratch()
    poll_history, last_change_date = None, None

    def parse_batch(raw_events: DataFrame) -> DataFrame:
        return parse_user_events(raw_events).select("seq", "ingest_time", "user_id")

    def get_max_date(df: DataFrame, time_col: str) -> date | None:
        return df.select(F.max(local_date(unix_millis(time_col), time_zone))).first()[0]

    def filter_by_poll_history(batch_df: DataFrame) -> DataFrame:
        nonlocal poll_history, last_change_date
        if (
            last_change_date is None
            or get_max_date(batch_df, "ingest_time") > last_change_date
        ):
            users = house.seed("user_info").select("id", "user_name", "user_level")
            change_feed = filter_after_snapshot(house.read("db_changes"), settings)
            scratch.free(poll_history)
            poll_history = scratch.table(
                build_daily_poll_history(
                    users,
                    capture_changes(change_feed, settings, ["user_info"]),
                    time_zone,
                )
            )
            last_change_date = get_max_date(change_feed, "commit_time")
        return allowlist_by_poll(batch_df, poll_history, time_zone)

    write_batch = make_append_writer(
        house.topic("polled_events"), filter_by_poll_history
    )
    return StreamJob(
        consumer,
        consumer.subscribe(house.topic("user_events")),
        write_batch,
        parse=parse_batch,
    )
