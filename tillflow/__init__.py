"""A real-time warehouse for an online shop, built on Spark DataFrames and Structured Streaming."""

from tillflow.session import build_session
from tillflow.settings import Settings
from tillflow.warehouse import LayeredWarehouse, Warehouse

__all__ = ["LayeredWarehouse", "Settings", "Warehouse", "build_session"]
