"""End-to-end pipelines from raw inputs through every intermediate layer to stored statistics.

Each layer is published before the next one starts, so an interrupted run can safely be retried.
"""

from tillflow.operators import visitor_stats as visitors
from tillflow.operators.province_stats import aggregate_provinces
from tillflow.plans import database, sales, traffic
from tillflow.plans.restart import once
from tillflow.session import run_concurrently
from tillflow.warehouse import Warehouse


def raw_log_to_visitor_stats(house: Warehouse) -> None:
    """Build clean pages, unique visits, bounces and visitor statistics from raw logs."""
    once(_log_path, "visitor_stats")(house.layered())


def changes_to_province_stats(house: Warehouse) -> None:
    """Build envelopes, facts, dimensions, wide orders and province statistics from raw CDC events."""
    once(_order_path, "province_stats")(house.layered())


def raw_to_product_stats(house: Warehouse) -> None:
    """Build wide orders, wide payments and product statistics from raw logs and CDC events."""
    once(_both_paths, "product_stats")(house.layered())


def _log_path(house: Warehouse) -> None:
    traffic.clean_logs(house)
    run_concurrently(
        house.spark,
        lambda: traffic.unique_visits(house),
        lambda: traffic.bounces(house),
    )
    measures = visitors.build_visitor_measures(
        house.pages().read(), house.read("unique_visits"), house.read("bounces")
    )
    house.topic("visitor_stats").append(
        visitors.aggregate_visitors(measures, house.settings)
    )


def _order_path(house: Warehouse) -> None:
    _route_changes(house)
    sales.order_wide(house)
    stats = aggregate_provinces(sales.read_wide_orders(house), house.settings)
    house.topic("province_stats").append(stats)


def _both_paths(house: Warehouse) -> None:
    def publish_wide_payments() -> None:
        _route_changes(house)
        sales.payment_wide(house)

    run_concurrently(
        house.spark, lambda: traffic.clean_logs(house), publish_wide_payments
    )
    sales.store_product_stats(
        house, house.read("order_wide"), house.read("payment_wide")
    )


def _route_changes(house: Warehouse) -> None:
    database.ingest_changes(house)
    database.route_database(house)
