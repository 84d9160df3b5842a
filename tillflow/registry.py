"""Registry of batch jobs, streaming jobs and queries that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from tillflow import queries
from tillflow.plans import database, learning, rebuilds, sales, traffic
from tillflow.streaming import dashboards, events
from tillflow.streaming import database as live_database
from tillflow.streaming import traffic as live_traffic


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


BATCH_JOBS = _index_by_name(
    traffic.clean_logs,
    traffic.log_messages,
    traffic.unique_visits,
    traffic.bounces,
    traffic.visitor_stats,
    traffic.keyword_stats,
    traffic.drop_resent_pages,
    traffic.device_sketches,
    traffic.restate_daily_traffic,
    database.ingest_changes,
    database.ensure_dim_tables,
    database.route_database,
    database.upsert_dimensions,
    database.sku_price_history,
    sales.order_wide,
    sales.payment_wide,
    sales.product_stats,
    sales.province_stats,
    sales.product_keyword_stats,
    rebuilds.raw_log_to_visitor_stats,
    rebuilds.changes_to_province_stats,
    rebuilds.raw_to_product_stats,
    learning.bounce_prediction,
    learning.order_payment_prediction,
    learning.sku_recommendations,
    learning.buyer_segments,
)


def discover_queries() -> dict[str, Callable]:
    """Return all functions in the query packages with the signature `(spark, data_dir)`, keyed by name."""
    packages = (
        import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
