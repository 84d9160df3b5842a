"""Per-device clickstream analysis: unique visits, bounces, consecutive matches and sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tillflow.functions.pages import is_entry
from tillflow.functions.times import format_local_date
from tillflow.operators.rows import first_per_key
from tillflow.operators.sequences import running_sum, with_next, with_running_aggregates

PAGE_ORDER = ("ts", "seq")
_ROWS_PER_BLOCK = 4096


def get_daily_unique_visits(pages: DataFrame, time_zone: str) -> DataFrame:
    """Return the first entry page to arrive per device and local date (`dt`), keeping all columns."""
    entries = pages.filter(is_entry()).withColumn(
        "dt", format_local_date(col("ts"), time_zone)
    )
    return first_per_key(entries, "mid", "dt")


def with_bounce_outcome(
    pages: DataFrame,
    entry_flag: Column,
    timeout_ms: int,
    keys: Sequence[str] = ("mid",),
) -> DataFrame:
    """Add a bounce `outcome` to pages where `entry_flag` is true; it is null for non-bounces.

    The outcome is `matched` if the device's next page within the timeout is another entry, and
    `timeout` if there is no next page within it.
    """
    pages_with_next = with_next(
        pages, keys, PAGE_ORDER, _next_ts=col("ts"), _next_entry=entry_flag
    )
    gap_ms = col("_next_ts") - col("ts")
    outcome = when(gap_ms.isNull() | (gap_ms >= timeout_ms), "timeout").when(
        col("_next_entry"), "matched"
    )
    return pages_with_next.select(
        *pages.columns, when(entry_flag, outcome).alias("outcome")
    )


def classify_entries(pages: DataFrame, timeout_ms: int) -> DataFrame:
    """Return every entry page with all its columns and its bounce `outcome`."""
    # Non-entry pages only need their key and sort columns, so null out the rest to reduce shuffle size.
    required_columns = {"mid", *PAGE_ORDER}
    entry_flag = is_entry()
    pruned = pages.select(
        *(
            (
                name
                if name in required_columns
                else when(entry_flag, col(name)).alias(name)
            )
            for name in pages.columns
        ),
        entry_flag.alias("_entry"),
    )
    return (
        with_bounce_outcome(pruned, col("_entry"), timeout_ms)
        .filter("_entry")
        .drop("_entry")
    )


def detect_bounces(pages: DataFrame, timeout_ms: int) -> DataFrame:
    """Return the entry pages that bounced, with all their columns and their `outcome`."""
    return classify_entries(pages, timeout_ms).filter(col("outcome").isNotNull())


def consecutive_matches(
    df: DataFrame,
    keys: Sequence[str],
    predicate: Column,
    lengths: Sequence[int],
    within_ms: int,
) -> DataFrame:
    """Find runs of consecutive rows per key that all match `predicate` and span less than `within_ms`.

    Returns one row per run for each length in `lengths`. Runs may overlap.
    """
    if min(lengths) < 1:
        raise ValueError("a run has at least one row")
    flagged = df.select(*keys, *PAGE_ORDER, predicate.alias("_matches"))
    numbered = with_running_aggregates(
        flagged, keys, PAGE_ORDER, row_no=running_sum(lit(1))
    )

    # Replicate each block's leading rows into preceding blocks so that runs can cross block boundaries.
    row_no = col("row_no")
    primary_block = floor(row_no / _ROWS_PER_BLOCK)
    first_block = floor((row_no - (max(lengths) - 1)) / _ROWS_PER_BLOCK)
    blocks = explode(sequence(greatest(first_block, lit(0)), primary_block))
    window = Window.partitionBy(*keys, "_block").orderBy(row_no)
    ends = (
        lead(struct(lit(n).alias("length"), row_no, *PAGE_ORDER), n - 1).over(window)
        for n in lengths
    )
    end = col("end")
    return (
        numbered.filter("_matches")
        .withColumn("_block", blocks)
        .withColumn("ends", array(*ends))
        .filter(col("_block") == primary_block)
        .withColumn("end", explode("ends"))
        .filter(
            (end["row_no"] - row_no == end["length"] - 1)
            & (end["ts"] - col("ts") < within_ms)
        )
        .select(
            end["length"].alias("run_length"),
            col("seq").alias("first_seq"),
            *keys,
            col("ts").alias("first_ts"),
            end["seq"].alias("last_seq"),
            end["ts"].alias("last_ts"),
        )
    )


def with_visit_number(pages: DataFrame) -> DataFrame:
    """Add `visit_no`, which increments at each of a device's entry pages; pages before the first get 0."""
    return with_running_aggregates(
        pages, ["mid"], PAGE_ORDER, visit_no=running_sum(is_entry().cast("int"))
    )


def deduplicate_resent(df: DataFrame) -> DataFrame:
    """Deduplicate ignoring `seq` and `ingest_time`, keeping the first arrival and counting copies in `copy_ct`."""
    dedup_columns = [name for name in df.columns if name not in ("seq", "ingest_time")]
    return (
        df.groupBy(*dedup_columns)
        .agg(
            F.min("seq").alias("seq"),
            min_by("ingest_time", "seq").alias("ingest_time"),
            count("*").alias("copy_ct"),
        )
        .select(*df.columns, "copy_ct")
    )
