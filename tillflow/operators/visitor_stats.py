"""Traffic statistics per window, app version, channel, area and new-visitor flag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillflow import schemas
from tillflow.functions.numbers import total
from tillflow.functions.pages import is_entry
from tillflow.operators.rows import union_all
from tillflow.operators.visits import get_daily_unique_visits, with_bounce_outcome
from tillflow.operators.windows import aggregate_tumbling_windows, with_window_bounds
from tillflow.settings import Settings

SEGMENTS = ("vc", "ch", "ar", "is_new")
MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")


def build_visitor_measures(
    pages: DataFrame, unique_visits: DataFrame, bounces: DataFrame
) -> list[DataFrame]:
    """Build a measure row for each page view, unique visit and bounce, with its segment and `ts`."""
    return [
        _build_page_measures(pages),
        _build_count_measure(unique_visits, "uv_ct"),
        _build_count_measure(bounces, "uj_ct"),
    ]


def build_page_log_measures(pages: DataFrame, settings: Settings) -> list[DataFrame]:
    """Build visitor measures from a complete page log, counting bounces and page views in the same pass."""
    pages = pages.select("seq", "mid", "ts", "last_page_id", "during_time", *SEGMENTS)
    classified_pages = with_bounce_outcome(
        pages, is_entry(), settings.bounce_timeout_ms
    )
    return [
        _build_page_measures(
            classified_pages, col("outcome").isNotNull().cast("int").alias("uj_ct")
        ),
        _build_count_measure(
            get_daily_unique_visits(pages, settings.time_zone), "uv_ct"
        ),
    ]


def aggregate_visitors(measures: list[DataFrame], settings: Settings) -> DataFrame:
    """Sum the measures per window and segment; `ts` is the earliest event time in the group."""
    aggregates = [
        *(total(name).alias(name) for name in MEASURES),
        F.min("ts").alias("ts"),
    ]
    windows = aggregate_tumbling_windows(
        union_all(measures), SEGMENTS, aggregates, settings.window_ms
    )
    stats = with_window_bounds(windows, settings.window_ms, settings.time_zone)
    return stats.select(*schemas.VISITOR_STATS.names)


def _build_page_measures(pages: DataFrame, *extra_measures: Column) -> DataFrame:
    counts = lit(1).alias("pv_ct"), is_entry().cast("int").alias("sv_ct")
    return pages.select(
        *SEGMENTS, "ts", *counts, col("during_time").alias("dur_sum"), *extra_measures
    )


def _build_count_measure(df: DataFrame, measure: str) -> DataFrame:
    return df.select(*SEGMENTS, "ts", lit(1).alias(measure))
