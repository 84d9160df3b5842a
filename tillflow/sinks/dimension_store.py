"""Dimension tables defined by routing rules, storing the latest value per key and column as a string."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tillflow.functions.documents import to_string_map
from tillflow.schemas import LONG, TEXT, build_schema
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.storage import Folder

MAX_TABLES = 10_000

_TABLE_METADATA_SCHEMA = build_schema(
    sink_table=TEXT,
    column_names=ArrayType(TEXT),
    key_column=TEXT,
    table_options=TEXT,
    created_seq=LONG,
)
# Each cell stores the `seq` of the change that set it, so changes can be merged in any order.
_ROW_SCHEMA = build_schema(
    sink_table=TEXT, row_key=TEXT, cells=ArrayType(build_schema(seq=LONG, value=TEXT))
)


@dataclass(frozen=True)
class TableMetadata:
    """A dimension table's columns, key and options, and the log position at which it was created."""

    sink_table: str
    column_names: list[str]
    key_column: str = "id"
    table_options: str = ""
    created_seq: int = 0


class DimensionStore:
    """Dimension tables that are created once and then changed only by partial upserts.

    All tables share one keyed table, partitioned by table name, so a single write applies a batch
    to all of them atomically.
    """

    def __init__(self, folder: Folder):
        self._layouts = folder / "layouts"
        self._known: dict[str, TableMetadata] = {}
        self._rows = KeyedTable(
            folder / "rows",
            _ROW_SCHEMA,
            ["sink_table", "row_key"],
            ["sink_table"],
            self._latest_cells,
        )

    def layouts(self) -> dict[str, TableMetadata]:
        """Return the metadata of all existing tables, keyed by table name."""
        for filename in self._layouts.names():
            name = filename.removesuffix(".json")
            if name not in self._known:
                self._known[name] = TableMetadata(
                    **json.loads(self._layouts.read_text(filename))
                )
        return dict(self._known)

    def layout_rows(self) -> DataFrame:
        """Return the metadata as a DataFrame with one row per table."""
        return self._layouts.spark.read.schema(_TABLE_METADATA_SCHEMA).json(
            self._layouts.create().path
        )

    def create(self, metadata: TableMetadata) -> None:
        """Create an empty table if it does not already exist."""
        self._layouts.write_text(
            f"{metadata.sink_table}.json", json.dumps(asdict(metadata))
        )

    def create_all(self, metadata_df: DataFrame) -> None:
        """Create any missing tables listed in `metadata_df`, which has the same schema as `layout_rows`."""
        rows = metadata_df.limit(MAX_TABLES + 1).collect()
        if len(rows) > MAX_TABLES:
            raise ValueError(
                f"the rules define more than {MAX_TABLES} dimension tables"
            )
        for row in rows:
            self.create(TableMetadata(**row.asDict()))

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert changes into multiple tables at once. Columns missing from a change keep their values.

        Each change has a `seq`, the row image `fields`, and the `sink_table`, `column_names` and
        `key_column` of its target table. The upsert is idempotent.
        """
        fields = col("fields")
        updates_df = changes_df.withColumn("fields", to_string_map(fields)).select(
            "sink_table",
            fields[col("key_column")].alias("row_key"),
            transform("column_names", lambda name: _cell(fields[name])).alias("cells"),
        )
        self._rows.merge(updates_df)

    def upsert_into(self, name: str, changes_df: DataFrame) -> None:
        """Upsert rows with a `seq` and the columns of table `name`. Nulls do not overwrite stored values."""
        metadata = self.layouts()[name]
        updates_df = changes_df.select(
            lit(name).alias("sink_table"),
            col(metadata.key_column).cast("string").alias("row_key"),
            array(
                *(_cell(col(column).cast("string")) for column in metadata.column_names)
            ).alias("cells"),
        )
        self._rows.merge(updates_df)

    def table(self, name: str) -> DataFrame:
        """Return the current rows of table `name`."""
        metadata = self.layouts()[name]
        columns = {
            column: get("cells", i)["value"]
            for i, column in enumerate(metadata.column_names)
        }
        # Read the key from `row_key` so that key filters are pushed down before segments are merged.
        columns[metadata.key_column] = col("row_key")
        df = self._rows.read().filter(col("sink_table") == name)
        return df.select(*(value.alias(column) for column, value in columns.items()))

    def records(self) -> DataFrame:
        """Return the rows of all tables as `sink_table`, `row_key` and a `fields` map of all columns."""
        values = transform(
            "column_names", lambda _, index: get("cells", index)["value"]
        )
        df = self._rows.read().join(self.layout_rows(), "sink_table")
        return df.select(
            "sink_table",
            "row_key",
            map_from_arrays("column_names", values).alias("fields"),
        )

    def cells(self) -> DataFrame:
        """Return all tables in long format, with one row per table, key and column."""
        return self.records().select(
            "sink_table",
            "row_key",
            explode("fields").alias("column_name", "column_value"),
        )

    def describe(self) -> DataFrame:
        """Return one row per table and column, including the column's 1-based position."""
        columns_df = self.layout_rows().select(
            "*", posexplode("column_names").alias("index", "name")
        )
        return columns_df.select(
            "sink_table",
            col("name").alias("column_name"),
            (col("index") + 1).alias("pos"),
            lit("string").alias("column_type"),
            (col("name") == col("key_column")).alias("is_key"),
            "table_options",
        )

    def _latest_cells(self, df: DataFrame) -> DataFrame:
        max_columns = max(
            (len(metadata.column_names) for metadata in self.layouts().values()),
            default=1,
        )
        latest_cells = array(*(F.max(get("cells", i)) for i in range(max_columns)))
        return df.groupBy("sink_table", "row_key").agg(latest_cells.alias("cells"))


def _cell(value: Column) -> Column:
    return when(
        value.isNotNull(),
        struct(col("seq").cast("bigint").alias("seq"), value.alias("value")),
    )
