"""Batch jobs for the order pipeline."""

from pyspark.sql import DataFrame

from tillflow.operators import orders
from tillflow.operators import product_stats as products
from tillflow.operators.enrichment import enrich_province
from tillflow.operators.keyword_stats import aggregate_product_keywords
from tillflow.operators.province_stats import aggregate_provinces
from tillflow.plans.restart import once
from tillflow.warehouse import Warehouse


def load_sold_lines(house: Warehouse) -> DataFrame:
    """Return orders joined to their line items, without dimension enrichment."""
    return orders.build_sold_lines(
        house.orders().read(), house.lines().read(), house.settings
    )


def load_paid_lines(house: Warehouse, order_lines: DataFrame) -> DataFrame:
    """Join order lines to the warehouse's payments."""
    payments = orders.prepare_payments(
        house.payments().read(), house.settings.time_zone
    )
    return orders.payment_wide(order_lines, payments, house.settings)


def read_wide_orders(house: Warehouse) -> DataFrame:
    """Read the `order_wide` topic and add the order creation time as `order_at`."""
    return orders.with_created_at(
        house.read("order_wide"), "order_at", house.settings.time_zone
    )


@once
def order_wide(house: Warehouse) -> None:
    """Publish orders joined to their line items and enriched with user, province and product dimensions."""
    wide_orders = orders.order_wide(
        load_sold_lines(house), house.dimension, house.settings
    )
    house.topic("order_wide").append(wide_orders)


@once
def payment_wide(house: Warehouse) -> None:
    """Publish payments joined to their wide orders, building `order_wide` first if needed."""
    order_wide(house)
    house.topic("payment_wide").append(load_paid_lines(house, read_wide_orders(house)))


def store_product_stats(
    house: Warehouse, order_lines: DataFrame, paid_lines: DataFrame
) -> None:
    """Write product statistics from the warehouse's page views and actions and the given order and paid lines."""
    pages = house.pages().read()
    settings = house.settings
    time_zone = settings.time_zone
    measures = [
        products.click_measures(pages),
        products.display_measures(pages),
        *(
            products.action_measures(house.actions(k).read(), k, time_zone)
            for k in products.ACTION_KINDS
        ),
        products.order_measures(order_lines, time_zone),
        products.payment_measures(paid_lines, time_zone),
    ]
    totals = products.product_totals(measures, settings.window_ms)
    house.topic("product_stats").append(
        products.describe_products(totals, house.dimension, settings)
    )


@once
def product_stats(house: Warehouse) -> None:
    """Write impressions, clicks, actions, orders and payments per product and window."""
    order_lines = load_sold_lines(house)
    store_product_stats(house, order_lines, load_paid_lines(house, order_lines))


@once
def province_stats(house: Warehouse) -> None:
    """Write distinct order counts and revenue per province and window."""
    enriched_lines = enrich_province(
        load_sold_lines(house), house.dimension("base_province")
    )
    house.topic("province_stats").append(
        aggregate_provinces(enriched_lines, house.settings)
    )


@once
def product_keyword_stats(house: Warehouse) -> None:
    """Write the clicks, cart additions and orders attributed to keywords in product names."""
    settings = house.settings
    measures = [
        products.click_measures(house.pages().read()),
        products.action_measures(
            house.actions("cart").read(), "cart", settings.time_zone
        ),
        products.order_measures(load_sold_lines(house), settings.time_zone),
    ]
    totals = products.product_totals(measures, settings.window_ms)
    keyword_stats = aggregate_product_keywords(
        totals, house.dimension("sku_info"), settings
    )
    house.topic("product_keyword_stats").append(keyword_stats)
