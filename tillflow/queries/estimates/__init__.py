"""Sketch-based approximate queries on the page log."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.traffic import device_sketches
from tillflow.queries.shared import open_warehouse
from tillflow.reports import sketches


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct devices per channel from stored daily sketches."""
    warehouse = open_warehouse(spark, data_dir)
    device_sketches(warehouse)
    return sketches.estimate_active_devices(warehouse.read("device_sketches"))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time per day and page type."""
    warehouse = open_warehouse(spark, data_dir)
    return sketches.estimate_dwell_quantiles(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def approx_hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which SKUs account for at least 1% of a day's impressions."""
    warehouse = open_warehouse(spark, data_dir)
    return sketches.estimate_frequent_skus(
        warehouse.read("page_log"), warehouse.settings.time_zone
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of product categories."""
    warehouse = open_warehouse(spark, data_dir)
    return sketches.estimate_category_overlap(
        warehouse.read("page_log"), warehouse.dimension("sku_info")
    )
