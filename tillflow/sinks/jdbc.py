"""JDBC sink that appends statistics to a table in an analytical database."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillflow.operators.rows import conform_to_schema, join_null_safe
from tillflow.sources.jdbc import read_jdbc
from tillflow.sources.topics import BACKFILL
from tillflow.storage import Folder, Scratch

SCHEME = "jdbc:"


def write_stats(
    df: DataFrame,
    url: str,
    table: str,
    transient: Collection[str] = (),
    batch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append rows to an existing table, matching fields to columns by position, not by name.

    The `transient` fields are excluded and never computed. Each task writes its rows in batches
    within one transaction, so a failed task is rolled back. A task that commits but is lost before
    reporting success is retried, so give the table a key if duplicates are unacceptable.
    """
    properties = dict(properties or {})
    source_columns = [name for name in df.columns if name not in transient]
    target_columns = df.sparkSession.read.jdbc(
        url, table, properties=properties
    ).columns
    if len(source_columns) != len(target_columns):
        raise ValueError(
            f"{table} has {len(target_columns)} columns, but there are {len(source_columns)} fields"
        )
    writer = (
        df.select(*source_columns)
        .toDF(*target_columns)
        .write.option("batchsize", batch_size)
    )
    writer.jdbc(url, table, mode="append", properties=properties)


@dataclass(frozen=True)
class JdbcTable:
    """An existing SQL table used as a topic, addressed as `jdbc:...#table`.

    Jobs can append statistics to it or read a dimension from it, but cannot read it as a stream.
    Rows whose `keys` already exist in the table are skipped, so rerunning a job or batch is idempotent.
    That check reads only the batch's range of the first key. Without keys, completed segments are recorded
    in the `ledger` folder and skipped on retry, so only a failure during a write can produce duplicates.
    """

    spark: SparkSession
    url: str
    table: str
    schema: StructType
    ledger: Folder
    keys: Sequence[str] = ()

    def read(self) -> DataFrame:
        partition_column = next(
            (name for name in ("id", "seq") if name in self.schema.names), None
        )
        df = read_jdbc(
            self.spark,
            self.url,
            f"SELECT * FROM {self.table}",
            split_by=partition_column,
        )
        source_columns = {name.lower() for name in df.columns}
        casts = (
            col(f.name).try_cast(f.dataType).alias(f.name)
            for f in self.schema
            if f.name in source_columns
        )
        return conform_to_schema(df.select(*casts), self.schema)

    def stream(self, after: str = "") -> DataFrame:
        raise ValueError(
            f"the SQL table {self.table} cannot be read as a stream; capture its changes instead"
        )

    def end(self) -> str:
        return ""

    def append(self, df: DataFrame, segment: str = BACKFILL) -> bool:
        df = df.select(*self.schema.names)
        return (
            self._append_new_keys(df)
            if self.keys
            else self._append_new_segment(df, segment)
        )

    def _append_new_segment(self, df: DataFrame, segment: str) -> bool:
        if (self.ledger / segment).exists():
            return False
        write_stats(df, self.url, self.table)
        self.ledger.write_text(segment, self.table)
        return True

    def _append_new_keys(self, df: DataFrame) -> bool:
        with Scratch() as scratch:
            df = scratch.table(df)
            # Materialize the anti join so that reading the target table finishes before writing starts.
            df = scratch.table(
                join_null_safe(df, self._keys_near(df), self.keys, "anti")
            )
            if df.isEmpty():
                return False
            write_stats(df, self.url, self.table)
        return True

    def _keys_near(self, df: DataFrame) -> DataFrame:
        leading_key = self.keys[0]
        min_key, max_key = df.agg(F.min(leading_key), F.max(leading_key)).first()
        key_field = self.spark.read.jdbc(self.url, self.table).schema[
            self.schema.names.index(leading_key)
        ]
        # Databases cannot compare CLOBs, so disable predicate pushdown for them and filter in Spark.
        can_push_down = key_field.metadata.get("jdbcClientType") != "CLOB"
        target_df = self.spark.read.option("pushDownPredicate", can_push_down).jdbc(
            self.url, self.table
        )
        in_range_df = target_df.toDF(*self.schema.names).filter(
            col(leading_key).between(min_key, max_key)
        )
        return in_range_df.select(
            *(col(key).cast(self.schema[key].dataType) for key in self.keys)
        )
