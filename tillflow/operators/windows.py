"""Tumbling event-time windows for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_millis, window

from tillflow.functions.times import floor_ms, format_time


def aggregate_tumbling_windows(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], size_ms: int
) -> DataFrame:
    """Aggregate per key and epoch-aligned window, with the window start in `window_ms`.

    Batch input is windowed on `ts`. Streaming input is windowed on its watermarked `event_time`, so
    that each window is emitted once, when final, and its state is then evicted.
    """
    if not df.isStreaming:
        start = floor_ms(col("ts"), size_ms).alias("window_ms")
        return df.groupBy(start, *keys).agg(*aggregates)
    grouped = df.groupBy(window("event_time", f"{size_ms} milliseconds"), *keys).agg(
        *aggregates
    )
    return grouped.withColumn("window_ms", unix_millis("window.start")).drop("window")


def with_window_bounds(windows: DataFrame, size_ms: int, time_zone: str) -> DataFrame:
    """Add the window start (`stt`) and exclusive end (`edt`) as local time strings."""
    start = col("window_ms")
    return windows.withColumns(
        {
            "stt": format_time(start, time_zone),
            "edt": format_time(start + size_ms, time_zone),
        }
    )
