"""Queries on source database change data capture (CDC), routing rules and dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillflow import schemas
from tillflow.functions.documents import format_row_image, cast_field, parse_row_image
from tillflow.operators import changes, history, routing
from tillflow.operators.orders import with_order_time_fields
from tillflow.operators.records import decode_records as decode
from tillflow.operators.rows import union_all
from tillflow.plans import database as batch
from tillflow.queries.shared import open_warehouse
from tillflow.reports.drift import detect_dimension_drift
from tillflow.schemas import LONG, MONEY, TEXT, build_schema
from tillflow.streaming import dashboards
from tillflow.streaming import database as live
from tillflow.streaming.declared import DeclaredTable, capture_table
from tillflow.streaming.replay import run_in_any_order

_SKU_TABLE = DeclaredTable(
    "shop", "sku_info", build_schema(id=LONG, sku_name=TEXT, price=MONEY, tm_id=LONG)
)
_ORDER_TABLE = DeclaredTable(
    "shop",
    "order_info",
    build_schema(id=LONG, order_status=TEXT, total_amount=MONEY, out_trade_no=LONG),
)


def ingest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelopes published by the CDC stream, with row images formatted as single-line strings."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], live.ingest_changes)
    return warehouse.read("change_envelopes").select(
        "seq",
        col("database").alias("database_name"),
        col("tableName").alias("table_name"),
        col("type").alias("change_type"),
        format_row_image(col("before")).alias("before_fields"),
        format_row_image(col("after")).alias("after_fields"),
    )


def route_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing stream and return each change event's destination and retained fields."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], live.route_database)
    facts = warehouse.read("facts").withColumn("route", lit("fact"))
    retained_fields = when(
        col("sink_table").isNotNull(), format_row_image(parse_row_image(col("payload")))
    )
    return union_all([facts, warehouse.read("routing_notes")]).select(
        "seq",
        "table_name",
        "change_type",
        "route",
        "sink_table",
        retained_fields.alias("kept_fields"),
    )


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dimension tables through the routing stream and return one row per cell."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], live.route_database)
    return warehouse.dimension_store().cells()


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture an initial snapshot of the user table, followed by its incremental changes."""
    warehouse = open_warehouse(spark, data_dir, tables=("user_info",))
    run_in_any_order(warehouse, ["db_changes"], live.snapshot_then_changes)
    row_image = changes.row_image()
    return warehouse.read("captured_rows").select(
        "phase",
        "seq",
        cast_field(row_image, "id", LONG).alias("id"),
        col("type").alias("change_type"),
        *(
            cast_field(row_image, name).alias(name)
            for name in ("user_name", "user_level", "gender", "birthday")
        ),
    )


def to_retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trademark table changes to a stream of add and retract messages."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], live.trademark_updates)
    return warehouse.read("trademark_updates")


def capture_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture SKUs (with an initial snapshot) and orders as typed add and retract messages."""
    warehouse = open_warehouse(spark, data_dir)
    jobs = partial(
        capture_table, table=_SKU_TABLE, snapshot=warehouse.seed("sku_info")
    ), partial(capture_table, table=_ORDER_TABLE)
    run_in_any_order(warehouse, ["db_changes"], *jobs)
    return union_all(
        table.output(warehouse).read().select(lit(table.name).alias("table_name"), "*")
        for table in (_SKU_TABLE, _ORDER_TABLE)
    )


def dimension_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between the stored dimensions and the source database's current rows."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(
        warehouse, ["db_changes"], live.route_database, live.mirror_database
    )
    store = warehouse.dimension_store()
    mirror = live.mirror(warehouse).read()
    return detect_dimension_drift(
        store.records(), store.layout_rows(), warehouse.read("rule_changes"), mirror
    )


def changelog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source database's current rows from the CDC mirror, with deletes applied."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], live.mirror_database)
    return (
        live.mirror(warehouse)
        .read()
        .select(
            "table_name",
            "id",
            col("seq").alias("last_seq"),
            format_row_image(col("fields")).alias("row_fields"),
        )
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode order inserts into typed records and add their date, hour and epoch time."""
    warehouse = open_warehouse(spark, data_dir)
    order_changes = changes.select_changes(
        warehouse.read("db_changes"), warehouse.settings, ["order_info"]
    )
    inserts = changes.deduplicate_changes(
        order_changes.filter(col("type") == "insert").select("seq", "after_json")
    )
    return with_order_time_fields(
        decode(inserts, schemas.ORDER, "after_json"), warehouse.settings.time_zone
    )


def current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active routing rules, flagging those deleted at the source."""
    return routing.current_rules(open_warehouse(spark, data_dir).read("rule_changes"))


def ensure_dim_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dimension tables defined by the routing rules and list their columns."""
    warehouse = open_warehouse(spark, data_dir)
    batch.ensure_dim_tables(warehouse)
    return warehouse.dimension_store().describe()


def upsert_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user inserts and updates and return the stored user dimension."""
    warehouse = open_warehouse(spark, data_dir, tables=("user_info",))
    batch.upsert_dimensions(warehouse)
    return (
        warehouse.dimension_store()
        .table("dim_user_info")
        .withColumn("id", col("id").cast("bigint"))
    )


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price history, with one row per validity interval."""
    warehouse = open_warehouse(spark, data_dir)
    batch.sku_price_history(warehouse)
    return warehouse.read("sku_price_history")


def order_lines_as_of_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the list price as of the time of sale."""
    warehouse = open_warehouse(spark, data_dir)
    prices = batch.read_sku_price_events(warehouse)
    return history.with_list_price(
        warehouse.read("order_detail"), prices, warehouse.settings.time_zone
    )


def order_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each order in the change feed first reached each status."""
    warehouse = open_warehouse(spark, data_dir)
    envelopes = changes.capture_changes(
        warehouse.read("db_changes"), warehouse.settings, ["order_info"]
    )
    return history.build_order_status_timeline(envelopes)


def cart_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cart quantity per SKU after processing the entire CDC stream."""
    warehouse = open_warehouse(spark, data_dir)
    run_in_any_order(warehouse, ["db_changes"], dashboards.cart_totals)
    return dashboards.cart_totals_table(warehouse).read().drop("seq")
