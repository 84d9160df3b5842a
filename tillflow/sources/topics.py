"""Topics: append-only sequences of records that jobs write to and read as tables or streams."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from tillflow.functions.documents import JSON_WRITE_OPTIONS
from tillflow.storage import Folder

# Segment name for a batch job's entire output. It sorts before every streaming segment.
BACKFILL = "backfill"


def batch_segment(batch_id: int) -> str:
    """Return the segment name for a micro-batch."""
    return f"batch-{batch_id:012d}"


def _file_position() -> Column:
    """Return each row's `segment/file` path. These paths sort in append order."""
    return substring_index("_metadata.file_path", "/", -2)


class Source(Protocol):
    """A source of records for batch or streaming reads."""

    def read(self) -> DataFrame:
        """Read all currently available records."""

    def stream(self, after: str = "") -> DataFrame:
        """Stream records from the beginning, or after a position returned by `end`."""

    def end(self) -> str:
        """Return the position after the last available record."""


class Topic(Source, Protocol):
    """A source that also supports appends."""

    def append(self, df: DataFrame, segment: str = BACKFILL) -> bool:
        """Append `df` as `segment`. Return False if that segment was already written."""


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as a folder of segments, or any existing Parquet table read as a topic.

    Each segment is committed atomically and only once, so retrying a failed write is idempotent.
    A stream reads up to `max_batch_bytes` per micro-batch, oldest files first, and always at least one file.
    """

    folder: Folder
    schema: StructType
    file_format: str = "parquet"
    max_batch_bytes: int | None = None

    def read(self) -> DataFrame:
        return self._load(self.folder.spark.read)

    def stream(self, after: str = "") -> DataFrame:
        rate_limit_options = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        df = self._load(self.folder.spark.readStream.options(**rate_limit_options))
        return df.filter(_file_position() > after) if after else df

    def end(self) -> str:
        return self.read().select(F.max(_file_position())).first()[0] or ""

    def append(self, df: DataFrame, segment: str = BACKFILL) -> bool:
        writer = df.select(*self.schema.names).write.format(self.file_format)
        if self.file_format == "json":
            writer = writer.options(**JSON_WRITE_OPTIONS)
        return self.folder.publish(segment, writer.save) is not None

    def _load(self, reader) -> DataFrame:
        reader = reader.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.load(self.folder.path, self.file_format)


@dataclass(frozen=True)
class FileTopicFamily:
    """Topics under one folder. Each row is routed to the topic named in its `selector` column."""

    folder: Folder
    schema: StructType
    selector: str
    max_batch_bytes: int | None = None

    def member(self, name: str) -> FileTopic:
        return FileTopic(
            (self.folder / name).create(),
            self.schema,
            max_batch_bytes=self.max_batch_bytes,
        )

    def read(self) -> DataFrame:
        """Read the records of all topics in the family."""
        return FileTopic(self.folder, self.schema).read()

    def append(self, df: DataFrame, segment: str = BACKFILL) -> None:
        """Write rows to their topics in one pass, skipping topics that already have `segment`."""
        staging = self.folder.draft()
        routed_df = df.select(*self.schema.names, col(self.selector).alias("member"))
        routed_df.write.partitionBy("member").parquet(staging.folder.path)
        for partition_dir in staging.folder.names():
            (self.folder / partition_dir.removeprefix("member=")).adopt(
                staging.folder / partition_dir, segment
            )
        staging.discard()


@dataclass(frozen=True)
class TransformedSource:
    """A source wrapper that applies the same transformation to batch and streaming reads."""

    source: Source
    transform: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.transform(self.source.read())

    def stream(self, after: str = "") -> DataFrame:
        return self.transform(self.source.stream(after))

    def end(self) -> str:
        return self.source.end()
