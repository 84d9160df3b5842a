"""Directories on the cluster's shared file system, and scratch space for intermediate tables."""

import tempfile
from collections.abc import Callable
from functools import cache, cached_property
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory accessed through the Hadoop FileSystem API, with atomic writes.

    Each entry is written to a hidden staging path that Spark readers ignore, then renamed into place.
    Existing entries are never overwritten, which makes every write idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that do not read the Hadoop configuration."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def create(self) -> "Folder":
        self._files.mkdirs(self._handle)
        return self

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden and staging entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> "Draft":
        """Return a new hidden staging path in this directory."""
        return Draft(self)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "Draft | None":
        """Call `write_fn` on a staging path, then rename it to `name`. Return None if `name` exists."""
        if (self / name).exists():
            return None
        staging = self.draft()
        staging.fill(write_fn)
        staging.reveal(self / name)
        return staging

    def adopt(self, source: "Folder", name: str) -> None:
        """Move the fully written `source` into this directory as `name`, unless `name` exists."""
        target = self.create() / name
        if not target.exists() and not self._files.rename(
            source._handle, target._handle
        ):
            raise OSError(f"could not publish {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, unless it already exists."""

        def write_file(path: str) -> None:
            stream = self._files.create(Folder(self.spark, path)._handle, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(name, write_file)

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class Draft:
    """A staging path owned by this process. No other kind of path can be deleted."""

    def __init__(self, parent: Folder, label: str = "_draft"):
        self.folder = parent / f"{label}-{uuid4().hex}"

    def fill(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on the staging path, deleting any partial output on failure."""
        try:
            write_fn(self.folder.path)
        except Exception:
            self.discard()
            raise

    def reveal(self, target: Folder) -> None:
        if not self.folder._files.rename(self.folder._handle, target._handle):
            raise OSError(f"could not publish {target.path}")
        self.folder = target

    def discard(self) -> None:
        self.folder._files.delete(self.folder._handle, True)


@cache
def _local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillflow-", ignore_cleanup_errors=True)


def create_scratch_staging_dir(spark: SparkSession, label: str) -> Draft:
    """A new entry under `spark.checkpoint.dir`. Only a session with a single JVM may leave that unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(_local_scratch_root().name).as_uri()
    return Draft(Folder(spark, root), label)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new folder under `spark.checkpoint.dir` that outlives its maker."""
    return create_scratch_staging_dir(spark, label).folder


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, Draft]] = []

    def table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `rows` as a scratch Parquet table and read it back.

        This truncates the lineage in a way that survives executor loss, and gives downstream steps
        column pruning and accurate size statistics for join planning.
        """
        staging = create_scratch_staging_dir(rows.sparkSession, "table")
        staging.fill(rows.write.partitionBy(*partition_by).parquet)
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
            staging.folder.path
        )
        self._tables.append((materialized_df, staging))
        return materialized_df

    def free(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this instance did not create."""
        for materialized_df, staging in self._tables:
            if any(materialized_df is table for table in tables):
                staging.discard()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*(materialized_df for materialized_df, _ in self._tables))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table that is retained because the caller's result reads from it."""
    return Scratch().table(rows)


def count_input_files(rows: DataFrame) -> int:
    """Count the input files of `rows` without transferring their paths to Python."""
    return len(rows._jdf.inputFiles())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
