"""Batch jobs for the log pipeline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    unix_millis,
)

from tillflow.functions.numbers import total
from tillflow.functions.pages import is_entry
from tillflow.functions.times import (
    local_date,
    format_local_date,
    parse_local_timestamp,
)
from tillflow.operators import keyword_stats as keywords
from tillflow.operators import logs, messages, visits
from tillflow.operators import visitor_stats as visitors
from tillflow.plans.layers import publish_clean_logs
from tillflow.plans.restart import once, once_from_raw
from tillflow.reports.sketches import build_daily_device_sketches
from tillflow.schemas import LONG, RAW_LINE, TEXT, build_schema
from tillflow.sinks.daily_totals import DailyTotals
from tillflow.sources.topics import BACKFILL
from tillflow.storage import Scratch
from tillflow.warehouse import Warehouse


@once_from_raw
def clean_logs(house: Warehouse) -> None:
    """Quarantine dirty log lines, repair the new-visitor flag, and split the rest by event type."""
    with Scratch() as scratch:
        parsed_log = scratch.table(logs.parse_log(house.read("app_log")))
        publish_clean_logs(house, parsed_log, BACKFILL)


@once_from_raw
def log_messages(house: Warehouse) -> None:
    """Publish app starts, page views, impressions, unique visits and bounces in the app's nested JSON format."""
    clean_logs(house)
    topics = house.family("log_messages")
    settings = house.settings
    topics.append(
        messages.build_log_messages(
            house.read("start_log"), house.read("clean_page_log")
        )
    )
    parsed_pages = logs.parse_log(
        topics.member(messages.PAGES_TOPIC).read().select(*RAW_LINE.names),
        with_displays=False,
    )
    with Scratch() as scratch:
        page_views = scratch.table(messages.extract_page_views(parsed_pages))
        topics.append(
            messages.build_visit_messages(
                page_views, settings.time_zone, settings.bounce_timeout_ms
            )
        )


@once
def unique_visits(house: Warehouse) -> None:
    """Publish the first entry page per device and day."""
    unique_visits_df = visits.get_daily_unique_visits(
        house.pages().read(), house.settings.time_zone
    )
    house.topic("unique_visits").append(unique_visits_df)


@once
def bounces(house: Warehouse) -> None:
    """Publish entry pages with no further page view in the same visit within the bounce timeout."""
    bounces_df = visits.detect_bounces(
        house.pages().read(), house.settings.bounce_timeout_ms
    )
    house.topic("bounces").append(bounces_df)


@once
def visitor_stats(house: Warehouse) -> None:
    """Write visits, page views, bounces and time spent per window, computed directly from the page log."""
    measures = visitors.build_page_log_measures(house.pages().read(), house.settings)
    house.topic("visitor_stats").append(
        visitors.aggregate_visitors(measures, house.settings)
    )


@once
def keyword_stats(house: Warehouse) -> None:
    """Write search counts per keyword and window."""
    occurrences = keywords.extract_search_keywords(house.pages().read())
    house.topic("keyword_stats").append(
        keywords.aggregate_keywords(occurrences, house.settings)
    )


@once
def drop_resent_pages(house: Warehouse) -> None:
    """Deduplicate redelivered page views and write the page log partitioned by date."""
    deduplicated = visits.deduplicate_resent(house.pages().read())
    event_date = format_local_date(col("ts"), house.settings.time_zone)
    house.family("distinct_pages").append(
        deduplicated.withColumn("dt", coalesce(event_date, lit("undated")))
    )


@once
def device_sketches(house: Warehouse) -> None:
    """Write one bounded-size sketch of distinct devices per day and channel."""
    sketches = build_daily_device_sketches(
        house.pages().read(), house.settings.time_zone
    )
    house.topic("device_sketches").append(sketches)


def daily_traffic(house: Warehouse) -> DailyTotals:
    """Return the table of traffic per day and channel. Its segments track which loads have completed."""
    return DailyTotals(
        house.folder("daily_traffic"),
        build_schema(
            ch=TEXT, mid=TEXT, pv_ct=LONG, sv_ct=LONG, dur_sum=LONG, last_load_dt=TEXT
        ),
        group="ch",
        member="mid",
        measures={
            "pv_ct": total,
            "sv_ct": total,
            "dur_sum": total,
            "last_load_dt": F.max,
        },
        max_segments=None,
    )


def load_traffic_day(house: Warehouse, ingest_day: date) -> None:
    """Add the page views ingested on `ingest_day` to the traffic totals for their event dates."""
    time_zone = house.settings.time_zone
    start, end = (
        parse_local_timestamp(lit(f"{day} 00:00:00"), time_zone)
        for day in (ingest_day, ingest_day + timedelta(1))
    )
    ingest_time = col("ingest_time")
    _load_by_ingest_day(
        house, house.pages().read().filter((ingest_time >= start) & (ingest_time < end))
    )


def restate_daily_traffic(house: Warehouse) -> None:
    """Backfill every ingestion day not yet loaded into the daily traffic table, oldest first."""
    _load_by_ingest_day(house, house.pages().read())


def _load_by_ingest_day(house: Warehouse, pages: DataFrame) -> None:
    """Aggregate page views in one scan, partition the totals by ingestion day, and load each partition in order."""
    time_zone = house.settings.time_zone
    table = daily_traffic(house)
    date_columns = local_date(unix_millis("ingest_time"), time_zone).alias(
        "ingest_day"
    ), format_local_date(col("ts"), time_zone).alias("dt")
    totals = pages.groupBy(*date_columns, "ch", "mid").agg(
        count("*").alias("pv_ct"),
        count_if(is_entry()).alias("sv_ct"),
        total("during_time").alias("dur_sum"),
    )
    with Scratch() as scratch:
        totals = scratch.table(totals, "ingest_day")
        # Safe to collect: the size is bounded by the number of ingestion days times event dates.
        for day, affected_dates in sorted(
            totals.groupBy("ingest_day").agg(collect_set("dt")).collect()
        ):
            day_totals = totals.filter(col("ingest_day") == day).withColumn(
                "last_load_dt", lit(str(day))
            )
            table.load(day_totals, day.toordinal(), affected_dates)
