"""Periodically refreshed table snapshots."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow.storage import Draft, Folder


class PolledTable:
    """A snapshot of a changing table, fully refreshed once the poll interval has elapsed.

    The snapshot is written under `folder`, so it survives executor loss and the source is
    queried at most once per interval.
    """

    def __init__(
        self,
        loader: Callable[[], DataFrame],
        folder: Folder,
        interval_ms: int,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._load = loader
        self._folder = folder
        self._interval_seconds = interval_ms / 1000
        self._clock = clock
        self._copy: Draft | None = None
        self._rows: DataFrame | None = None
        self._due = 0.0

    def current(self) -> DataFrame:
        """Return the snapshot, refreshing it if stale. Do not use earlier results after this call."""
        now = self._clock()
        if self._rows is None or now >= self._due:
            df, snapshot = self._load(), self._folder.draft()
            path = (snapshot.folder / "rows").path
            df.write.parquet(path)
            if self._copy is not None:
                self._copy.discard()
            self._copy, self._due = snapshot, now + self._interval_seconds
            self._rows = df.sparkSession.read.schema(df.schema).parquet(path)
        return self._rows
