"""Queries on the log pipeline, from raw log lines to unique visits and bounces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    lit,
    map_keys,
    sort_array,
)

from tillflow.functions.documents import parse_row_image
from tillflow.functions.pages import is_entry
from tillflow.operators import logs, visits
from tillflow.operators.rows import union_all
from tillflow.plans import traffic as batch
from tillflow.queries.shared import open_warehouse
from tillflow.streaming import traffic as live
from tillflow.streaming.replay import run_in_any_order, run_to_end

_VISIT_COLUMNS = (
    "mid",
    "dt",
    "seq",
    "ts",
    "uid",
    "vc",
    "ch",
    "ar",
    "is_new",
    "page_id",
)
_BOUNCE_COLUMNS = ("seq", "mid", "ts", "vc", "ch", "ar", "is_new", "page_id", "outcome")


def archive_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw log lines by arrival date and return the archived rows."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["app_log"], live.archive_raw_log)
    return warehouse.read("log_archive").select("seq", "dt", "payload")


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dirty records, app starts, page views and impressions published by the cleaning stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["app_log"], live.clean_logs)
    device_columns = ["mid", "is_new", "ts"]
    page_columns = ["page_id", "item", "item_type"]
    outputs_by_kind = {
        "dirty": ("dirty_log", ["payload"]),
        "start": ("start_log", device_columns),
        "page": ("clean_page_log", device_columns + page_columns),
        "display": ("display_log", ["pos", *page_columns]),
    }
    log_records = union_all(
        warehouse.read(topic).select("seq", lit(kind).alias("log_kind"), *columns)
        for kind, (topic, columns) in outputs_by_kind.items()
    )
    return log_records.fillna({"pos": 0}).select(
        "seq", "pos", "log_kind", *device_columns, *page_columns, "payload"
    )


def log_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages from the five log topics in the app's nested JSON format, with their field names."""
    warehouse = open_warehouse(spark, data_dir)
    batch.log_messages(warehouse)
    body = col("payload")
    field_names = array_join(
        sort_array(array_distinct(map_keys(parse_row_image(body)))), ","
    )
    return warehouse.read("log_messages").select(
        "topic", "seq", "pos", field_names.alias("field_names"), body.alias("body")
    )


def first_day_new_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the new-visitor flag on valid records, treating a device as new for its entire first day."""
    warehouse = open_warehouse(spark, data_dir)
    valid_logs, _ = logs.split_dirty(
        logs.parse_log(warehouse.read("app_log"), with_displays=False)
    )
    return logs.repair_new_flag_by_first_day(valid_logs, warehouse.settings.time_zone)


def unique_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry page view per device and day."""
    warehouse = open_warehouse(spark, data_dir)
    batch.unique_visits(warehouse)
    return warehouse.read("unique_visits").select(*_VISIT_COLUMNS)


def unique_visits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry page view per device and day from the page stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["page_log"], live.unique_visits)
    return warehouse.read("unique_visits").select(*_VISIT_COLUMNS)


def bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry page views with no further navigation within 10 seconds."""
    warehouse = open_warehouse(spark, data_dir)
    batch.bounces(warehouse)
    return warehouse.read("bounces").select(*_BOUNCE_COLUMNS)


def bounces_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bounces in the page stream, including timeouts for inactive devices."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["page_log"], live.bounces)
    return warehouse.read("bounces").select(*_BOUNCE_COLUMNS)


def consecutive_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of two and three consecutive entry page views per device within 10 seconds."""
    warehouse = open_warehouse(spark, data_dir)
    run_lengths = warehouse.settings.run_lengths
    within_ms = warehouse.settings.bounce_timeout_ms
    return visits.consecutive_matches(
        warehouse.read("page_log"), ["mid"], is_entry(), run_lengths, within_ms
    )


def consecutive_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive entry page views in the page stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["page_log"], live.entry_runs)
    return warehouse.read("entry_runs")


def drop_resent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the page log and count how many times each page view was received."""
    warehouse = open_warehouse(spark, data_dir)
    batch.drop_resent_pages(warehouse)
    return warehouse.read("distinct_pages").select(
        "seq", "mid", "ts", "page_id", "copy_ct"
    )
