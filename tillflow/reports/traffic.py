"""Traffic reports on visitor acquisition, navigation and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from tillflow.functions.numbers import safe_divide, total
from tillflow.functions.pages import clicked_sku, displayed_sku, is_entry
from tillflow.functions.times import (
    extract_date,
    floor_ms,
    extract_hour,
    local_date,
    format_local_date,
)
from tillflow.operators.keyword_stats import extract_search_keywords
from tillflow.operators.rows import (
    prepare_for_skew_join,
    unpivot_columns,
    top_per_key,
    union_all,
)
from tillflow.operators.sequences import with_next
from tillflow.operators.visitor_stats import MEASURES, SEGMENTS
from tillflow.operators.visits import PAGE_ORDER, with_visit_number
from tillflow.settings import MINUTE_MS
from tillflow.storage import materialize

# Purchase funnel steps in order: output count column -> required page ID.
FUNNEL_STEPS = {
    "detail_ct": "good_detail",
    "cart_ct": "cart",
    "trade_ct": "trade",
    "payment_ct": "payment",
}
_SPANS_PER_SLICE = 16


def detect_crawler_devices(
    pages: DataFrame, time_zone: str, window_ms: int = MINUTE_MS, min_burst: int = 20
) -> DataFrame:
    """Return traffic for each device and day with at least `min_burst` page views in a sliding window.

    Page views are pre-aggregated per millisecond and partitioned into time slices, so a task gets
    a bounded number of rows even when one device produces most of the log.
    """
    ts = col("ts")
    counts_per_ms = pages.groupBy("mid", ts).agg(
        count("*").alias("pv_ct"), count_if(is_entry()).alias("sv_ct")
    )
    event_slice, overlap_slice = (
        floor_ms(time, _SPANS_PER_SLICE * window_ms) for time in (ts, ts + window_ms)
    )
    slice_window = Window.partitionBy("mid", "slice").orderBy(ts)
    # Subtracting two running sums is O(1) per row; a sliding sum would recompute each frame.
    running_total, total_before_window = (
        F.sum("pv_ct").over(slice_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -window_ms)
    )
    burst = col("burst")
    crawlers = (
        counts_per_ms.withColumn(
            "slice", explode(array_distinct(array(event_slice, overlap_slice)))
        )
        .withColumn("burst", running_total - coalesce(total_before_window, lit(0)))
        .filter(col("slice") == event_slice)
        .groupBy("mid", local_date(ts, time_zone).alias("dt"))
        .agg(
            F.max(burst).alias("peak_ct"),
            min_by(ts, struct(-burst, ts)).alias("peak_ts"),
            F.sum("pv_ct").alias("pv_ct"),
            F.sum("sv_ct").alias("sv_ct"),
        )
        .filter(col("peak_ct") >= min_burst)
    )
    daily_totals = pages.groupBy(local_date(ts, time_zone).alias("dt")).agg(
        count("*").alias("day_ct")
    )
    return crawlers.join(daily_totals, "dt").select(
        "mid",
        col("dt").cast("string"),
        "peak_ct",
        "peak_ts",
        "pv_ct",
        "sv_ct",
        safe_divide("pv_ct", "day_ct").alias("day_share"),
    )


def build_visit_sessions(pages: DataFrame) -> DataFrame:
    """Sessionize page views into one row per visit; each of a device's entry pages starts a new visit."""
    visits = (
        with_visit_number(pages)
        .groupBy("mid", "visit_no")
        .agg(
            F.min(struct(*PAGE_ORDER, "ch", "page_id")).alias("landing"),
            F.max(struct(*PAGE_ORDER, "page_id")).alias("exit"),
            count("*").alias("page_ct"),
            total("during_time").alias("dur_sum"),
        )
    )
    return visits.select(
        col("landing.seq").alias("first_seq"),
        "mid",
        "landing.ch",
        col("landing.ts").alias("start_ts"),
        col("exit.ts").alias("end_ts"),
        col("landing.page_id").alias("landing_page"),
        col("exit.page_id").alias("exit_page"),
        "page_ct",
        "dur_sum",
    )


def roll_up_daily_visitors(visitor_stats: DataFrame) -> DataFrame:
    """Roll up daily visitor statistics in total, by hour and by segment, with per-visit rates."""
    breakdowns = {
        "total": lit(None).cast("string"),
        "hour": extract_hour("stt"),
        **{name: col(name) for name in SEGMENTS},
    }
    rates = {
        "bounce_rate": "uj_ct",
        "pages_per_visit": "pv_ct",
        "ms_per_visit": "dur_sum",
    }
    return (
        visitor_stats.select(
            extract_date("stt").alias("dt"),
            unpivot_columns("breakdown", "segment", breakdowns),
            *MEASURES
        )
        .groupBy("dt", "breakdown", "segment")
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .withColumns(
            {name: safe_divide(measure, "sv_ct") for name, measure in rates.items()}
        )
    )


def compute_page_funnel(pages: DataFrame, time_zone: str) -> DataFrame:
    """Count the visits that reach each purchase funnel step in order, by landing date and channel."""
    visit_keys = ["mid", "visit_no"]
    position = col("place")
    visit_pages = materialize(
        with_visit_number(pages).select(
            *visit_keys, struct(*PAGE_ORDER).alias("place"), "ch", "page_id"
        )
    )
    step_results = [
        visit_pages.groupBy(*visit_keys).agg(
            F.min(struct(position, "ch")).alias("landing")
        )
    ]
    converted_visits = None
    for count_column, page_id in FUNNEL_STEPS.items():
        step_views = visit_pages.filter(col("page_id") == page_id)
        if converted_visits is not None:
            step_views = step_views.join(converted_visits, visit_keys).filter(
                position > col("reached_at")
            )
        converted_visits = prepare_for_skew_join(
            step_views.groupBy(*visit_keys).agg(F.min(position).alias("reached_at"))
        )
        step_results.append(
            converted_visits.select(
                *visit_keys, col("reached_at.seq").alias(count_column)
            )
        )
    visits = (
        union_all(step_results)
        .groupBy(*visit_keys)
        .agg(*(F.max(name).alias(name) for name in ("landing", *FUNNEL_STEPS)))
    )
    return visits.groupBy(
        format_local_date(col("landing.place.ts"), time_zone).alias("dt"), "landing.ch"
    ).agg(
        count("*").alias("visit_ct"),
        *(count(count_column).alias(count_column) for count_column in FUNNEL_STEPS)
    )


def count_page_transitions(pages: DataFrame, time_zone: str) -> DataFrame:
    """Count daily transitions between page types; `from_page` is null for entry pages."""
    transitions = pages.groupBy(
        format_local_date(col("ts"), time_zone).alias("dt"),
        when(~is_entry(), col("last_page_id")).alias("from_page"),
        col("page_id").alias("to_page"),
    ).agg(
        count("*").alias("move_ct"),
        count_distinct("mid").alias("device_ct"),
        avg("during_time").alias("avg_during_ms"),
    )
    share = col("move_ct") / F.sum("move_ct").over(
        Window.partitionBy("dt", "from_page")
    )
    return transitions.select(
        "dt",
        "from_page",
        "to_page",
        "move_ct",
        "device_ct",
        share.alias("from_share"),
        "avg_during_ms",
    )


def device_retention(pages: DataFrame, time_zone: str) -> DataFrame:
    """Compute daily retention by first-visit cohort; a device is active on days it starts a visit."""
    active_days = (
        pages.filter(is_entry())
        .select("mid", local_date(col("ts"), time_zone).alias("day"))
        .distinct()
    )
    # Both windows have at most one row per day in each partition.
    return (
        active_days.withColumn("cohort", F.min("day").over(Window.partitionBy("mid")))
        .groupBy(
            col("cohort").cast("string").alias("cohort_dt"),
            datediff("day", "cohort").alias("day_offset"),
        )
        .agg(count("*").alias("active_ct"))
        .withColumn(
            "cohort_ct", F.max("active_ct").over(Window.partitionBy("cohort_dt"))
        )
        .withColumn("retention", safe_divide("active_ct", "cohort_ct"))
    )


def compute_click_through_rates(pages: DataFrame) -> DataFrame:
    """Compute the click-through rate of product impressions per page and placement.

    An impression counts as clicked if the device's next page view is that product's page. If a
    page shows the product several times, the click is attributed to the first impression.
    """
    clicked_item = when(clicked_sku().isNotNull() & ~is_entry(), col("item"))
    projected = pages.select(
        "mid", *PAGE_ORDER, "page_id", "displays", clicked_item.alias("opened")
    )
    with_next_click = with_next(
        projected, ["mid"], PAGE_ORDER, opened_next=col("opened")
    )
    clicked_display = struct(
        col("opened_next").alias("item"), lit("sku_id").alias("item_type")
    )
    clicked_position = array_position(
        arrays_zip("displays.item", "displays.item_type"), clicked_display
    )
    return (
        with_next_click.withColumn("clicked_place", clicked_position)
        .select(
            "page_id", "clicked_place", posexplode("displays").alias("index", "display")
        )
        .filter(displayed_sku(col("display")).isNotNull())
        .groupBy("page_id", "display.display_type", "display.pos_id")
        .agg(
            count("*").alias("display_ct"),
            count_if(col("index") + 1 == col("clicked_place")).alias("click_ct"),
        )
        .withColumn("click_rate", safe_divide("click_ct", "display_ct"))
    )


def aggregate_app_starts(starts: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate app starts, devices, loading time and ad skips per day, version and entry point."""
    is_ad_skipped = col("open_ad_id").isNotNull() & (col("open_ad_skip_ms") > 0)
    return starts.groupBy(
        format_local_date(col("ts"), time_zone).alias("dt"),
        "vc",
        col("entry").alias("start_entry"),
    ).agg(
        count("*").alias("start_ct"),
        count_distinct("mid").alias("device_ct"),
        avg("loading_time").alias("avg_loading_ms"),
        F.max("loading_time").alias("max_loading_ms"),
        count("open_ad_id").alias("ad_ct"),
        count_if(is_ad_skipped).alias("skipped_ct"),
    )


def rank_search_keywords(
    pages: DataFrame, time_zone: str, top_n: int = 10
) -> DataFrame:
    """Rank each day's top search keywords and include their counts for the previous day."""
    daily_counts = (
        extract_search_keywords(pages)
        .groupBy(local_date(col("ts"), time_zone).alias("dt"), "keyword")
        .agg(count("*").alias("ct"), count_distinct("mid").alias("device_ct"))
    )
    previous_day_window = (
        Window.partitionBy("keyword").orderBy(unix_date("dt")).rangeBetween(-1, -1)
    )
    with_previous_count = daily_counts.withColumn(
        "previous_ct", coalesce(F.sum("ct").over(previous_day_window), lit(0))
    )
    ranked = top_per_key(
        with_previous_count, ["dt"], [desc("ct"), "keyword"], top_n, "rank_no"
    )
    return ranked.select(
        col("dt").cast("string"), "rank_no", "keyword", "ct", "device_ct", "previous_ct"
    )
