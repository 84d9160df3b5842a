"""Queries on the stream of raw user events."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.queries.shared import open_warehouse
from tillflow.streaming import events
from tillflow.streaming.replay import run_in_any_order


def json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query user events through a SQL table declared over the event stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["user_events"], events.timed_events)
    return warehouse.read("timed_events")


def allowlisted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from allowlisted users, enriched with user name and age."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["user_events"], events.allowlisted_events)
    return warehouse.read("allowlisted_events")


def polled_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose user was in the most recent midnight snapshot of the user table."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["user_events"], events.polled_events)
    return warehouse.read("polled_events")
