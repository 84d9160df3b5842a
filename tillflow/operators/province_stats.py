"""Order counts and revenue per province and window, using the same SQL for batch and streaming."""

from pyspark.sql import DataFrame

from tillflow import schemas
from tillflow.functions.times import processing_time_ms
from tillflow.operators.windows import with_window_bounds
from tillflow.session import SESSION_LOCK
from tillflow.settings import Settings

# Streaming does not support COUNT(DISTINCT). Grouping by order first gives exact counts in both modes,
# and avoids skew by spreading a high-volume province across all tasks.
_PROVINCE_STATS_SQL = """
    SELECT unix_millis(window.start) AS window_ms, {province},
           CAST(COALESCE(SUM(amount), 0) AS DECIMAL(26, 2)) AS order_amount,
           COUNT(*) AS order_count
    FROM (
        SELECT window, {province}, SUM(split_total_amount) AS amount
        FROM IDENTIFIER(:table)
        GROUP BY window(order_at, '{size_ms:d} milliseconds'), {province}, order_id
    )
    GROUP BY window, {province}
"""


def aggregate_provinces(
    wide_orders: DataFrame, settings: Settings, table: str = "order_wide"
) -> DataFrame:
    """Aggregate wide orders by province and `order_at` window, registering the input as the temp view `table`."""
    province_columns = ", ".join(["province_id", *schemas.PROVINCE.names])
    query = _PROVINCE_STATS_SQL.format(
        province=province_columns, size_ms=settings.window_ms
    )
    with SESSION_LOCK:
        wide_orders.createOrReplaceTempView(table)
        window_stats = wide_orders.sparkSession.sql(query, args={"table": table})
    return (
        with_window_bounds(window_stats, settings.window_ms, settings.time_zone)
        .withColumn("ts", processing_time_ms(settings.clock_ms))
        .select(*schemas.PROVINCE_STATS.names)
    )
