"""Queries on the order pipeline: wide order and payment tables, and streaming dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators.orders import backfill_latest_lines
from tillflow.plans import sales as batch
from tillflow.queries.shared import open_warehouse
from tillflow.streaming import dashboards
from tillflow.streaming.replay import run_to_end


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their lines within five seconds and add user, province and product dimensions."""
    warehouse = open_warehouse(spark, data_dir)
    batch.order_wide(warehouse)
    return warehouse.read("order_wide")


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to the wide order lines of orders placed up to 15 minutes earlier."""
    warehouse = open_warehouse(spark, data_dir)
    batch.payment_wide(warehouse)
    return warehouse.read("payment_wide")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wide record per order line, filling missing fields from the earliest record."""
    return backfill_latest_lines(batch.load_sold_lines(open_warehouse(spark, data_dir)))


def running_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming dashboard's order count, buyer count and revenue per day and province."""
    warehouse = open_warehouse(spark, data_dir)
    run_to_end(warehouse, ["order_info"], dashboards.running_revenue)
    return (
        dashboards.revenue_table(warehouse)
        .read()
        .select(
            "dt",
            "province_id",
            "order_ct",
            col("member_ct").alias("buyer_ct"),
            "order_amount",
            "last_order_time",
        )
    )
