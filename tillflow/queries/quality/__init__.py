"""Queries that audit input data quality and report data loss in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.changes import capture_changes
from tillflow.operators.logs import parse_log
from tillflow.plans.sales import load_sold_lines
from tillflow.queries.shared import open_warehouse
from tillflow.reports import quality


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late rows that each streaming job's watermark would drop, per topic and day."""
    warehouse = open_warehouse(spark, data_dir)
    settings = warehouse.settings
    page_delays = {
        settings.bounce_delay_ms,
        settings.product_delay_ms,
        settings.visitor_delay_ms,
    }
    order_delays = {settings.join_delay_ms, settings.province_delay_ms}
    watermark_delays = {
        "page_log": sorted(page_delays),
        **dict.fromkeys(
            ("order_info", "order_detail", "payment_info"), sorted(order_delays)
        ),
    }
    return quality.late_rows(
        {topic: warehouse.read(topic) for topic in watermark_delays},
        watermark_delays,
        settings,
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of dirty or unusable raw log lines by reason, along with duplicate deliveries."""
    warehouse = open_warehouse(spark, data_dir)
    return quality.summarise_log_quality(
        parse_log(warehouse.read("app_log"), with_displays=False),
        warehouse.settings.time_zone,
    )


def order_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines dropped by the five-second interval join, with the reason for each."""
    warehouse = open_warehouse(spark, data_dir)
    return quality.find_unmatched_order_lines(
        warehouse.read("order_info"), warehouse.read("order_detail"), warehouse.settings
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total differs from the sum of their line amounts plus freight."""
    warehouse = open_warehouse(spark, data_dir)
    return quality.reconcile_order_amounts(
        warehouse.read("order_info"), warehouse.read("order_detail")
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders and payments as unpaid, paid, paid outside the time window, or orphan payments."""
    warehouse = open_warehouse(spark, data_dir)
    orders = warehouse.read("order_info")
    payments = warehouse.read("payment_info")
    return quality.reconcile_order_payments(orders, payments, warehouse.settings)


def dimension_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys in the six dimension lookups, with the affected revenue."""
    warehouse = open_warehouse(spark, data_dir)
    return quality.find_missing_dimension_keys(
        load_sold_lines(warehouse), warehouse.dimension
    )


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change events that are inconsistent with the previous event for the same row."""
    warehouse = open_warehouse(spark, data_dir)
    return quality.detect_change_feed_gaps(
        capture_changes(warehouse.read("db_changes"), warehouse.settings)
    )
