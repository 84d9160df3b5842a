"""Reports on visitor traffic and navigation paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators import logs
from tillflow.operators.visitor_stats import aggregate_visitors, build_page_log_measures
from tillflow.plans import traffic as batch
from tillflow.queries.shared import open_warehouse
from tillflow.reports import networks, traffic
from tillflow.settings import MINUTE_MS


def crawler_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect devices that reach 20 page views within a minute and report their traffic volume."""
    warehouse = open_warehouse(spark, data_dir)
    return traffic.detect_crawler_devices(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def restate_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page log incrementally by arrival date and return restated traffic per day and channel."""
    warehouse = open_warehouse(spark, data_dir)
    batch.restate_daily_traffic(warehouse)
    device_count = col("member_ct").alias("device_ct")
    return (
        batch.daily_traffic(warehouse)
        .read()
        .select(
            "dt",
            "ch",
            "pv_ct",
            "sv_ct",
            device_count,
            "dur_sum",
            "load_ct",
            "last_load_dt",
        )
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group page views into sessions, with landing page, exit page and session length."""
    return traffic.build_visit_sessions(
        open_warehouse(spark, data_dir).read("page_log")
    )


def daily_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up visitor statistics by day over six grouping sets, with bounce rates."""
    # 15-minute windows give the same daily and hourly totals as shorter windows, with far fewer rows.
    warehouse = open_warehouse(spark, data_dir, window_ms=15 * MINUTE_MS)
    measures = build_page_log_measures(warehouse.read("page_log"), warehouse.settings)
    return traffic.roll_up_daily_visitors(
        aggregate_visitors(measures, warehouse.settings)
    )


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion funnel from product page through cart and checkout to payment."""
    warehouse = open_warehouse(spark, data_dir)
    return traffic.compute_page_funnel(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily transitions between page types."""
    warehouse = open_warehouse(spark, data_dir)
    return traffic.count_page_transitions(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute device retention for cohorts defined by first-seen date."""
    warehouse = open_warehouse(spark, data_dir)
    return traffic.device_retention(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def display_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rates from impression to product page, by page, placement and position."""
    return traffic.compute_click_through_rates(
        open_warehouse(spark, data_dir).read("page_log")
    )


def app_start_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate app starts per day, version and entry point, with device counts, load time and ad skips."""
    warehouse = open_warehouse(spark, data_dir)
    app_starts, _ = logs.split_log(
        logs.parse_log(warehouse.read("app_log"), with_displays=False)
    )
    return traffic.aggregate_app_starts(app_starts, warehouse.settings.time_zone)


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten search keywords, with a day-over-day comparison."""
    warehouse = open_warehouse(spark, data_dir)
    return traffic.rank_search_keywords(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by linking devices that share user accounts."""
    return networks.resolve_identities(open_warehouse(spark, data_dir).read("page_log"))


def sku_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by PageRank over the product-to-product navigation graph."""
    return networks.compute_sku_page_rank(
        open_warehouse(spark, data_dir).read("page_log")
    )
