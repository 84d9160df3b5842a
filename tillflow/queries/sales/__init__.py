"""Reports on sales, products and buyers."""

from pyspark.sql import DataFrame, SparkSession
from tillflow.plans.sales import load_paid_lines, load_sold_lines
from tillflow.queries.shared import open_warehouse
from tillflow.reports import baskets, buyers, sales


def order_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the channel of the user's latest visit in the preceding 24 hours."""
    warehouse = open_warehouse(spark, data_dir)
    orders = warehouse.read("order_info")
    page_views = warehouse.read("page_log")
    return sales.attribute_orders_to_channels(
        orders, page_views, warehouse.settings.time_zone
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, revenue, payments and refunds per day, with a running total."""
    warehouse = open_warehouse(spark, data_dir)
    refunds = warehouse.actions("refund").read()
    return sales.compute_daily_revenue(
        warehouse.read("order_info"), warehouse.read("payment_info"), refunds
    )


def product_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily sales by category, trademark and SPU (product family), with subtotals."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.roll_up_product_hierarchy(
        load_sold_lines(warehouse), warehouse.dimension("sku_info")
    )


def daily_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten SKUs, SPUs, trademarks, categories and provinces by sales."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.rank_daily_top_sellers(load_sold_lines(warehouse), warehouse.dimension)


def spu_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SPUs by refund rate and positive review rate."""
    warehouse = open_warehouse(spark, data_dir)
    refunds = warehouse.actions("refund").read()
    comments = warehouse.actions("comment").read()
    return sales.compute_spu_satisfaction(
        warehouse.read("order_detail"), refunds, comments, warehouse.dimension
    )


def buyer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discounts by category, buyer gender and age band."""
    warehouse = open_warehouse(spark, data_dir)
    return sales.aggregate_buyer_demographics(
        load_sold_lines(warehouse), warehouse.dimension, warehouse.today()
    )


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    warehouse = open_warehouse(spark, data_dir)
    return buyers.compute_rfm_scores(
        buyers.build_buyer_profiles(warehouse.read("order_info"), warehouse.today())
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return baskets.find_co_purchased_products(
        open_warehouse(spark, data_dir).read("order_detail")
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all frequent itemsets of products ordered together."""
    return baskets.find_frequent_itemsets(
        open_warehouse(spark, data_dir).read("order_detail")
    )
