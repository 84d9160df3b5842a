"""Schema-driven CDC that publishes any database table as a typed stream of additions and retractions."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillflow.functions.numbers import try_cast_strict
from tillflow.operators import changes
from tillflow.operators.rows import conform_to_schema
from tillflow.schemas import BOOLEAN, LONG, TEXT, build_schema
from tillflow.sources.topics import FileTopic, batch_segment
from tillflow.streaming.job import Consumer, StreamJob
from tillflow.warehouse import Warehouse

_CDC_METADATA_FIELDS = build_schema(phase=TEXT, seq=LONG, is_add=BOOLEAN)


@dataclass(frozen=True)
class DeclaredTable:
    """A source table in the business database and the `columns` to capture. Rows with a null `key` are skipped."""

    database: str
    name: str
    columns: StructType
    key: str = "id"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[A-Za-z]\w*", name)
            for name in (self.database, self.name, *self.columns.names)
        ):
            raise ValueError(
                "names of databases, tables and columns must be letters, digits and underscores"
            )
        if self.key not in self.columns.names:
            raise ValueError(f"the key {self.key} is not among the declared columns")
        if conflicting_cols := {name.lower() for name in self.columns.names} & set(
            _CDC_METADATA_FIELDS.names
        ):
            raise ValueError(
                f"{', '.join(sorted(conflicting_cols))} cannot be declared, as the capture adds it"
            )

    def output(self, house: Warehouse) -> FileTopic:
        """Return the table's output topic. The snapshot segment sorts before the change segments."""
        folder = house.folder("captured_tables") / self.database / self.name
        return FileTopic(
            folder.create(), build_schema(_CDC_METADATA_FIELDS, self.columns)
        )

    def declare(self, house: Warehouse) -> None:
        """Register temp views: `<name>` for the rows captured so far and `<name>_stream` for streaming reads."""
        self.output(house).read().createOrReplaceTempView(self.name)
        self.output(house).stream().createOrReplaceTempView(f"{self.name}_stream")


def capture_table(
    house: Warehouse, table: DeclaredTable, snapshot: DataFrame | None = None
) -> StreamJob:
    """Publish a table's snapshot, then its deduplicated changes. An update emits a retraction, then an addition.

    `snapshot` is the table as of the configured `snapshot_time`, so earlier changes are skipped.
    It is published once, during job setup. Missing or unparseable fields become null.
    """
    consumer = Consumer(house, f"capture-{table.database}-{table.name}")
    output_topic = table.output(house)
    settings = replace(house.settings, database=table.database)
    change_feed = consumer.subscribe(house.topic("db_changes"))
    if snapshot is not None:
        typed_cols = (
            try_cast_strict(col(f.name).cast("string"), f.dataType).alias(f.name)
            for f in table.columns
        )
        metadata_cols = {
            "phase": lit("snapshot"),
            "seq": lit(0).cast(LONG),
            "is_add": lit(True),
        }
        output_topic.append(
            conform_to_schema(snapshot, table.columns)
            .select(*typed_cols)
            .dropna(subset=table.key)
            .withColumns(metadata_cols)
        )
        change_feed = changes.filter_after_snapshot(change_feed, settings)
    updates = changes.to_retract_stream(
        changes.capture_changes(change_feed, settings, [table.name]),
        table.columns,
        table.key,
    )
    table.declare(house)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_topic.append(batch_df, batch_segment(batch_id))
        table.declare(house)

    return StreamJob(consumer, updates.withColumn("phase", lit("change")), write_batch)
