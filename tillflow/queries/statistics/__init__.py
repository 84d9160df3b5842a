"""Statistics over 10-second windows, computed in batch, by streaming, or rebuilt from raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.numbers import money_total, total
from tillflow.functions.times import extract_date
from tillflow.operators.keyword_stats import (
    aggregate_keywords,
    extract_search_keywords,
    explode_keywords,
)
from tillflow.operators.rows import union_all
from tillflow.operators.segmentation import parse_word_list, segment, extract_vocabulary
from tillflow.plans import rebuilds, sales, traffic
from tillflow.queries.shared import open_warehouse
from tillflow.streaming import dashboards
from tillflow.streaming import traffic as live_traffic
from tillflow.streaming.live import replay_warehouse
from tillflow.streaming.replay import run_in_any_order, run_to_end


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unique visits, page views, sessions, bounces and dwell time per window and segment."""
    warehouse = open_warehouse(spark, data_dir)
    traffic.visitor_stats(warehouse)
    return warehouse.read("visitor_stats")


def visitor_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitor statistics from the page, unique-visit and bounce streams."""
    warehouse = open_warehouse(spark, data_dir)
    upstream_jobs = [live_traffic.unique_visits, live_traffic.bounces]
    run_to_end(warehouse, ["page_log"], upstream_jobs, live_traffic.visitor_stats)
    return warehouse.read("visitor_stats")


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, clicks, actions, orders, payments and refunds per product and window."""
    warehouse = open_warehouse(spark, data_dir)
    sales.product_stats(warehouse)
    return warehouse.read("product_stats")


def province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct order count and revenue per province and window."""
    warehouse = open_warehouse(spark, data_dir)
    sales.province_stats(warehouse)
    return warehouse.read("province_stats")


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per keyword and window."""
    warehouse = open_warehouse(spark, data_dir)
    traffic.keyword_stats(warehouse)
    return warehouse.read("keyword_stats")


def keyword_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword statistics from the page stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["page_log"], live_traffic.keyword_stats)
    return warehouse.read("keyword_stats")


def segmented_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search keywords per window, segmenting Chinese text with a vocabulary built from product names."""
    warehouse = open_warehouse(spark, data_dir)
    vocabulary = extract_vocabulary(warehouse.dimension("sku_info"), "sku_name")
    tokens = segment(
        extract_search_keywords(warehouse.read("page_log")), "keyword", vocabulary
    )
    return aggregate_keywords(tokens, warehouse.settings)


def dictionary_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Chinese search keywords per window, using longest-match dictionary segmentation."""
    warehouse = open_warehouse(spark, data_dir)
    tokens = segment(
        explode_keywords(warehouse.read("search_log")),
        "keyword",
        parse_word_list(warehouse.read("word_list")),
    )
    return aggregate_keywords(tokens, warehouse.settings)


def product_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, cart additions and orders per product name keyword and window."""
    warehouse = open_warehouse(spark, data_dir)
    sales.product_keyword_stats(warehouse)
    return warehouse.read("product_keyword_stats")


def trending_skus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked SKUs per one-hour window, sliding every ten minutes."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["page_log"], dashboards.trending_skus)
    return dashboards.trending_table(warehouse).read().drop("window_ms", "seq")


def raw_log_to_visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild visitor statistics end to end from raw logs."""
    warehouse = open_warehouse(spark, data_dir)
    rebuilds.raw_log_to_visitor_stats(warehouse)
    return warehouse.read("visitor_stats")


def changes_to_province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild province statistics end to end from the raw change feed."""
    warehouse = open_warehouse(spark, data_dir, lookups=("province",))
    rebuilds.changes_to_province_stats(warehouse)
    return warehouse.read("province_stats")


def raw_to_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild product statistics end to end from raw logs and the raw change feed."""
    warehouse = open_warehouse(spark, data_dir, lookups=("province", "product"))
    rebuilds.raw_to_product_stats(warehouse)
    return warehouse.read("product_stats")


def warehouse_live_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten streams concurrently and return daily totals from the three statistics tables."""
    warehouse = open_warehouse(spark, data_dir)
    replay_warehouse(warehouse)
    count_columns = {
        "visitor_stats": ("uv_ct", "pv_ct", "sv_ct", "uj_ct"),
        "product_stats": ("display_ct", "click_ct", "cart_ct"),
        "province_stats": ("order_count",),
    }
    amount_columns = {
        "province_stats": ("order_amount",),
        "product_stats": ("payment_amount", "refund_amount"),
    }
    window_stats = union_all(
        warehouse.read(table).select(
            "stt", *count_columns[table], *amount_columns.get(table, ())
        )
        for table in count_columns
    )
    return window_stats.groupBy(extract_date("stt").alias("dt")).agg(
        *(
            total(name).alias(name)
            for names in count_columns.values()
            for name in names
        ),
        *(
            money_total(name).alias(name)
            for names in amount_columns.values()
            for name in names
        ),
    )
