"""Streaming jobs for the log pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_utc_timestamp,
    struct,
    unix_millis,
    when,
    window,
)

from tillflow.functions.pages import is_entry
from tillflow.functions.times import epoch_ms_to_timestamp, format_local_date
from tillflow.operators import keyword_stats as keywords
from tillflow.operators import logs, visits
from tillflow.operators import visitor_stats as visitors
from tillflow.plans.layers import publish_clean_logs
from tillflow.schemas import TEXT, build_schema
from tillflow.session import cached, run_concurrently
from tillflow.settings import DAY_MS
from tillflow.sources.topics import batch_segment
from tillflow.streaming import firsts, lookahead
from tillflow.streaming.job import Consumer, StreamJob, make_append_writer
from tillflow.warehouse import Warehouse


def archive_raw_log(house: Warehouse) -> StreamJob:
    """Archive raw log lines by ingestion date and forward them to the raw log topic."""
    consumer = Consumer(house, "archive_raw_log")
    ingest_date = format_local_date(
        unix_millis("ingest_time"), house.settings.time_zone
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            house.spark,
            lambda: house.family("log_archive").append(
                batch_df, batch_segment(batch_id)
            ),
            lambda: house.topic("raw_log").append(batch_df, batch_segment(batch_id)),
        )

    return StreamJob(
        consumer,
        consumer.subscribe(house.topic("app_log")).withColumn("dt", ingest_date),
        write_batch,
    )


def clean_logs(house: Warehouse) -> StreamJob:
    """Quarantine invalid log lines, correct the new-visitor flag, and split valid records by log type."""
    consumer = Consumer(house, "clean_logs")
    seen_devices = firsts.SeenKeys(
        consumer.folder / "devices",
        build_schema(mid=TEXT),
        house.settings.table_buckets,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_clean_logs(
            house,
            batch_df,
            batch_segment(batch_id),
            lambda candidates_df: seen_devices.admit(candidates_df, batch_id),
        )

    return StreamJob(
        consumer,
        consumer.subscribe(house.topic("app_log")),
        write_batch,
        parse=logs.parse_log,
    )


def unique_visits(house: Warehouse) -> StreamJob:
    """Publish each device's first entry page of the day as soon as it arrives.

    Once the retention period has elapsed after the end of a day, its deduplication state is evicted
    and its late events are dropped.
    """
    consumer = Consumer(house, "unique_visits")
    settings = house.settings
    entries_df = consumer.subscribe(house.pages()).filter(is_entry())
    # Convert to local time so that a calendar day is an epoch-aligned window in any time zone.
    local_time = from_utc_timestamp(
        epoch_ms_to_timestamp(col("ts")), settings.time_zone
    )
    arrivals_df = entries_df.select("mid", "seq", local_time.alias("local_time"))
    consumer.count_late(arrivals_df, "local_time", DAY_MS)
    watermarked_df = arrivals_df.withWatermark(
        "local_time", f"{settings.visit_retention_ms} milliseconds"
    )
    dated_entries_df = entries_df.withColumn(
        "dt", format_local_date(col("ts"), settings.time_zone)
    )
    combined_df = firsts.union_with_first_seen(
        dated_entries_df, watermarked_df, window("local_time", "1 day"), "mid"
    )
    return StreamJob(
        consumer,
        combined_df,
        make_append_writer(house.topic("unique_visits"), firsts.first_rows),
        "update",
    )


def bounces(house: Warehouse) -> StreamJob:
    """Publish entry pages with no further navigation within the bounce timeout.

    The watermark finalizes each entry, so a timeout fires without waiting for the device's next page view.
    """
    consumer = Consumer(house, "bounces")
    settings = house.settings
    timeout_ms = settings.bounce_timeout_ms
    partition_keys = ["window_ms", "mid"]
    entry = when(is_entry(), struct("*")).alias("entry")
    pages_df = consumer.subscribe(house.pages()).select(
        "mid", "ts", "seq", is_entry().alias("is_entry"), entry
    )
    watermarked_df = consumer.timed_by_ts(
        pages_df, settings.bounce_delay_ms, timeout_ms
    )
    buffered_df = lookahead.buffer_with_lookahead(
        watermarked_df, "mid", timeout_ms, only_next=True, own_columns=["entry"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only (window, device) groups with an entry page of their own, not a lookahead copy, need sorting.
        has_entry = col("entry").isNotNull()
        with cached(
            batch_df.join(
                batch_df.filter(has_entry).select(*partition_keys),
                partition_keys,
                "semi",
            )
        ) as candidates_df:
            outcomes_df = visits.with_bounce_outcome(
                candidates_df, col("is_entry"), timeout_ms, partition_keys
            )
            bounces_df = outcomes_df.filter(
                has_entry & col("outcome").isNotNull()
            ).select("entry.*", "outcome")
            house.topic("bounces").append(bounces_df, batch_segment(batch_id))

    return StreamJob(consumer, buffered_df, write_batch, waits=True)


def entry_runs(house: Warehouse) -> StreamJob:
    """Publish runs of consecutive entry pages that a device opens within the bounce timeout."""
    consumer = Consumer(house, "entry_runs")
    settings = house.settings
    pages_df = consumer.subscribe(house.pages()).select(
        "mid", "ts", "seq", "last_page_id"
    )
    within_ms = settings.bounce_timeout_ms
    buffered_df = lookahead.buffer_with_lookahead(
        consumer.timed_by_ts(pages_df, settings.bounce_delay_ms, within_ms),
        "mid",
        within_ms,
    )

    def find_runs(batch_df: DataFrame) -> DataFrame:
        runs_df = visits.consecutive_matches(
            batch_df, ["window_ms", "mid"], is_entry(), settings.run_lengths, within_ms
        )
        return runs_df.filter(col("first_ts") < col("window_ms") + within_ms)

    return StreamJob(
        consumer,
        buffered_df,
        make_append_writer(house.topic("entry_runs"), find_runs),
        waits=True,
    )


def visitor_stats(house: Warehouse) -> StreamJob:
    """Write final visitor statistics from the page, unique-visit and bounce streams.

    Each input has its own watermark and the minimum closes the windows, so detection latency never
    makes a bounce late. With `wait_for_idle_inputs` disabled, the maximum watermark closes them instead,
    and the watermark delay is at least the worst-case bounce detection latency in event time.
    """
    consumer = Consumer(house, "visitor_stats")
    settings = house.settings
    sources = house.pages(), house.topic("unique_visits"), house.topic("bounces")
    measure_dfs = visitors.build_visitor_measures(*map(consumer.subscribe, sources))
    use_max_watermark = not settings.wait_for_idle_inputs
    detection_latency_ms = (
        2 * settings.bounce_timeout_ms + settings.bounce_delay_ms
        if use_max_watermark
        else 0
    )
    delay_ms = max(settings.visitor_delay_ms, detection_latency_ms)
    watermarked_dfs = [
        consumer.timed_by_ts(df, delay_ms, settings.window_ms) for df in measure_dfs
    ]
    stats_df = visitors.aggregate_visitors(watermarked_dfs, settings)
    write_batch = make_append_writer(house.topic("visitor_stats"))
    return StreamJob(
        consumer, stats_df, write_batch, waits=True, follows_fastest=use_max_watermark
    )


def keyword_stats(house: Warehouse) -> StreamJob:
    """Write the final count of each search keyword per window."""
    consumer = Consumer(house, "keyword_stats")
    settings = house.settings
    keywords_df = keywords.extract_search_keywords(consumer.subscribe(house.pages()))
    watermarked_df = consumer.timed_by_ts(
        keywords_df, settings.visitor_delay_ms, settings.window_ms
    )
    stats_df = keywords.aggregate_keywords(watermarked_df, settings)
    return StreamJob(
        consumer, stats_df, make_append_writer(house.topic("keyword_stats")), waits=True
    )
