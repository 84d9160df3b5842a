"""Queries backed by machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.models.forecast import forecast_orders
from tillflow.plans import learning
from tillflow.queries.shared import open_warehouse


def bounce_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounce probability and actual outcome for each entry page view after the training cutoff."""
    warehouse = open_warehouse(spark, data_dir)
    learning.bounce_prediction(warehouse)
    return warehouse.read("bounce_scores").drop("baseline")


def order_payment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment probability and actual outcome for each order after the training cutoff."""
    warehouse = open_warehouse(spark, data_dir)
    learning.order_payment_prediction(warehouse)
    return warehouse.read("payment_scores").drop("baseline")


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen SKUs per user based on clicks, favourites and cart additions."""
    warehouse = open_warehouse(spark, data_dir)
    learning.sku_recommendations(warehouse)
    return warehouse.read("sku_recommendations")


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    warehouse = open_warehouse(spark, data_dir)
    learning.buyer_segments(warehouse)
    return warehouse.read("buyer_segments")


def province_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly orders per province for the three days after the training cutoff."""
    warehouse = open_warehouse(spark, data_dir)
    return forecast_orders(warehouse.read("order_info"), warehouse.settings)
