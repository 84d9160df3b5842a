"""Shared test helpers."""

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.warehouse import INPUTS

# Base time for test timestamps: 2024-03-01 00:00:00 local time (UTC+8).
START_MS = 1_709_222_400_000


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START_MS`."""
    return datetime.fromtimestamp(START_MS // 1000, UTC) + timedelta(seconds=seconds)


def local_time_string(seconds: float) -> str:
    """Return the formatted local time `seconds` after `START_MS`."""
    return (timestamp_at(seconds) + timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")


def epoch_ms(seconds: float) -> int:
    return START_MS + int(f"{seconds * 1000:.0f}")


def page(
    seq: int, seconds: float, mid: str = "phone", entry: bool = False, **fields: object
) -> dict:
    """Build a page log row."""
    metadata = {
        "seq": seq,
        "ingest_time": timestamp_at(seconds),
        "ts": epoch_ms(seconds),
    }
    return {**metadata, "mid": mid, "last_page_id": None if entry else "home", **fields}


def make_click_event(seq: int, seconds: float, sku: int, **fields: object) -> dict:
    """Build a page log row for a product detail page view."""
    return page(
        seq, seconds, page_id="good_detail", item_type="sku_id", item=str(sku), **fields
    )


def fact(seq: int, seconds: float, **fields: object) -> dict:
    """Build an order, order line, payment or action row. `id` defaults to `seq`, and amounts may be strings."""
    amounts = {
        name: Decimal(value)
        for name, value in fields.items()
        if name.endswith(("amount", "fee")) and value
    }
    return {
        "seq": seq,
        "id": seq,
        "ingest_time": timestamp_at(seconds),
        "create_time": local_time_string(seconds),
        **fields,
        **amounts,
    }


def line(seq: int, payload: Mapping | str, seconds: float = 0) -> dict:
    """Build a raw app log or user event row."""
    text = (
        payload
        if isinstance(payload, str)
        else json.dumps(payload, separators=(",", ":"))
    )
    return {"seq": seq, "ingest_time": timestamp_at(seconds), "payload": text}


def change(
    seq: int,
    table: str,
    op: str,
    after: Mapping | None = None,
    before: Mapping | None = None,
) -> dict:
    """Build a CDC record committed `seq` seconds after `START_MS`."""
    images = {
        "before_json": before and json.dumps(before),
        "after_json": after and json.dumps(after),
    }
    return {
        "seq": seq,
        "commit_time": timestamp_at(seq),
        "topic": f"server.shop.{table}",
        "op": op,
        **images,
    }


def rule(
    seq: int,
    source: str,
    sink_type: str,
    sink_table: str,
    columns: str | None,
    **fields: object,
) -> dict:
    """Build a routing rule. `source` is a table name and a change type, such as "users insert"."""
    table, change_type = source.split()
    sink_fields = {
        "sink_type": sink_type,
        "sink_table": sink_table,
        "sink_columns": columns,
    }
    key_fields = {"source_table": table, "operate_type": change_type}
    return {
        "seq": seq,
        "commit_time": timestamp_at(seq),
        "op": "c",
        **key_fields,
        **sink_fields,
        **fields,
    }


def to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Convert dict rows to an Arrow table, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` is an input table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = INPUTS.get(schema) or StructType.fromDDL(schema)
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return spark.createDataFrame(to_arrow_table(schema, records), schema)


def append_input_segment(input_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Append a segment of rows to each named input table in `input_dir`."""
    for name, rows in tables.items():
        table_path = Path(input_dir) / f"{name}.parquet"
        staging_dir = table_path / "_draft"
        staging_dir.mkdir(parents=True)
        pq.write_table(to_arrow_table(INPUTS[name], rows), staging_dir / "rows.parquet")
        staging_dir.rename(
            table_path / f"part-{len(list(table_path.glob('part-*'))):04d}"
        )
    return str(input_dir)


def database(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `input_dir`."""
    connection = duckdb.connect()
    for name in INPUTS:
        table_path = Path(input_dir) / f"{name}.parquet"
        if table_path.exists():
            file_pattern = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for unordered comparison, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, query: str, input_dir: Path | str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = database(input_dir).sql(query)
    spark_types = {"varchar": "string", "integer": "int"}
    dtypes = (str(dtype).lower() for dtype in expected.types)
    assert actual.dtypes == [
        (name, spark_types.get(dtype, dtype))
        for name, dtype in zip(expected.columns, dtypes)
    ]
    assert_rows_equal(actual, expected.fetchall())


@contextmanager
def checks_in_background(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run `check` in a thread pool with the parameters of each selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running a few concurrently speeds up the suite
    and verifies that jobs can share a session. Yields futures keyed by test node ID.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
