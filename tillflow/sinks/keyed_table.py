"""Upserts into plain Parquet files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillflow.operators.rows import join_null_safe, last_per_key
from tillflow.schemas import INT, build_schema
from tillflow.storage import Draft, Folder, create_empty_df

_BUCKETS = "_buckets"


@dataclass(frozen=True)
class _Segment:
    """A folder containing the output of merge IDs `first` through `last`."""

    first: int
    last: int

    @classmethod
    def parse(cls, name: str) -> "_Segment":
        first, last = name.removeprefix("merges=").split("_")
        return cls(int(first), int(last))

    @property
    def name(self) -> str:
        return f"merges={self.first:012d}_{self.last:012d}"


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest `seq` for each key.

    A merge is idempotent and writes only the changed rows, as one atomically committed segment, so
    its cost does not grow with the table and readers never see a partial write. Readers combine
    the segments, and writers compact them when there are more than `max_segments`.
    A row flagged `is_deleted` is a tombstone: it hides its key and is retained so older rows cannot restore it.

    With `buckets`, rows are hash-partitioned by key, and key lookups read only the matching
    buckets. The bucket count is fixed when the table is created.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_segments: int | None = 16,
        buckets: int | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self._keys = keys
        self._buckets = (
            int(folder.read_text(_BUCKETS))
            if buckets and (folder / _BUCKETS).exists()
            else buckets
        )
        self._stored = build_schema(schema, bucket=INT) if buckets else schema
        self._partition_by = [*partition_by, "bucket"] if buckets else partition_by
        self._combine = combine or (lambda df: last_per_key(df, *keys))
        self._max_segments = max_segments
        self._written: dict[_Segment, Draft] = {}

    def has_merged(self, merge_id: int) -> bool:
        return any(
            segment.first <= merge_id <= segment.last
            for segment in self._live_segments()
        )

    def merge(
        self, df: DataFrame, merge_id: int | None = None, is_combined: bool = False
    ) -> None:
        """Upsert `df` under `merge_id` (default: the next ID), unless that ID is already committed.

        Set `is_combined` to avoid a shuffle if `df` already has one row per key.
        """
        if merge_id is None:
            merge_id = max(
                (segment.last + 1 for segment in self._live_segments()), default=0
            )
        if not self.has_merged(merge_id):
            self._compact()
            self._write(
                df if is_combined else self._combine(df), _Segment(merge_id, merge_id)
            )

    def read(
        self, matching: DataFrame | None = None, with_deleted: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the key values in `matching`."""
        segments = self._live_segments()
        df = self._load(segments, matching)
        if matching is not None:
            df = join_null_safe(df, matching, matching.columns, "semi")
        if len(segments) > 1:
            df = self._combine(df)
        if "is_deleted" in self.schema.names and not with_deleted:
            df = df.filter(~col("is_deleted")).drop("is_deleted")
        return df

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions, without the deduplication shuffle."""
        return self._load(self._live_segments())

    def last_merge(self) -> DataFrame:
        """Return the rows written by the latest merge."""
        return self._load(self._live_segments()[-1:])

    def _live_segments(self) -> list[_Segment]:
        live_segments: list[_Segment] = []
        segments = map(_Segment.parse, self.folder.names())
        for segment in sorted(segments, key=lambda s: (s.first, -s.last)):
            if not live_segments or segment.first > live_segments[-1].last:
                live_segments.append(segment)
        return live_segments

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._keys), lit(self._buckets)).cast(INT)

    def _load(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        if not segments:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self._stored).option("basePath", self.folder.path)
        df = reader.parquet(
            *((self.folder / segment.name).path for segment in segments)
        )
        if (
            self._buckets
            and matching is not None
            and set(self._keys) <= set(matching.columns)
        ):
            bucket_ids = [
                row[0] for row in matching.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(col("bucket").isin(bucket_ids))
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        if self._buckets:
            self.folder.write_text(_BUCKETS, str(self._buckets))
            df = df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        writer = df.select(*self._stored.names).write.partitionBy(*self._partition_by)
        draft = self.folder.publish(segment.name, writer.parquet)
        if draft is not None:
            self._written[segment] = draft

    def _compact(self) -> None:
        live_segments = self._live_segments()
        if self._max_segments is None or len(live_segments) < self._max_segments:
            return
        # Delete segments superseded by the previous compaction, now that their readers have had time to finish.
        for segment in self._written.keys() - set(live_segments):
            self._written.pop(segment).discard()
        # Skip leading segments that are larger than all later ones combined, to limit write amplification.
        sizes = [(self.folder / segment.name).size() for segment in live_segments]
        start = 0
        while start < len(live_segments) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        compacted_df = self._combine(self._load(live_segments[start:]))
        self._write(
            compacted_df, _Segment(live_segments[start].first, live_segments[-1].last)
        )
