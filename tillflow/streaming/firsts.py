"""Exact streaming deduplication that keeps the first row per key and emits it without delay.

Built-in deduplication keeps an arbitrary row within a batch. Here the first row is the one with the
lowest `seq` in the batch where the key first appears. A lower `seq` in a later batch, which can occur
with partitioned input, is treated as a duplicate. Hot keys are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct
from pyspark.sql.types import StructType

from tillflow.schemas import LONG, build_schema
from tillflow.session import cached
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.storage import Folder


def union_with_first_seen(
    df: DataFrame, source_df: DataFrame, *keys: Column | str
) -> DataFrame:
    """Union `df` with marker rows holding the first `seq` of each new key in `source_df`, for update mode.

    Seen keys are tracked in the state store, at the cost of a second scan of the key columns.
    """
    # In a streaming query this is the batch timestamp, which is stable across retries.
    batch_time = current_timestamp()
    first_seen = (
        source_df.withColumn("batch", batch_time)
        .groupBy(*keys)
        .agg(F.min(struct("batch", "seq")).alias("first"))
    )
    markers = first_seen.filter(col("first.batch") == batch_time).select(
        col("first.seq").alias("_first_seq")
    )
    return df.unionByName(markers, allowMissingColumns=True)


def first_rows(batch: DataFrame) -> DataFrame:
    """Return the first row of each new key from a batch produced by `union_with_first_seen`."""
    first_seq = col("_first_seq")
    data_df = batch.filter(first_seq.isNull()).drop("_first_seq")
    return data_df.join(
        batch.filter(first_seq.isNotNull()).select(first_seq.alias("seq")),
        "seq",
        "semi",
    )


class SeenKeys:
    """Tracks seen keys in a table instead of the state store, for keys too expensive to compute twice."""

    def __init__(self, folder: Folder, key: StructType, buckets: int):
        self._names = key.names
        # Each key is inserted only once, so the combine step is a no-op.
        self._table = KeyedTable(
            folder,
            build_schema(key, seq=LONG),
            key.names,
            combine=lambda df: df,
            buckets=buckets,
        )

    def admit(self, candidates: DataFrame, batch_id: int) -> DataFrame:
        """Record the unseen keys in `candidates` (one row per key) and return their `seq`. Idempotent on retry."""
        if not self._table.has_merged(batch_id):
            with cached(candidates):
                existing_keys = self._table.read(
                    matching=candidates.select(*self._names)
                )
                self._table.merge(
                    candidates.join(existing_keys, self._names, "anti"), batch_id
                )
        return self._table.last_merge().select("seq")
