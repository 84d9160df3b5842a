"""Shared streaming job infrastructure: offsets, watermarks, micro-batch processing and late-row tracking."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.times import MAX_EPOCH_MS, floor_ms, epoch_ms_to_timestamp
from tillflow.operators.rows import rebalance_batch, union_all
from tillflow.session import SESSION_LOCK, cached, overridden, run_concurrently
from tillflow.settings import DAY_MS
from tillflow.sources.topics import Source, Topic, batch_segment
from tillflow.storage import Folder
from tillflow.warehouse import Warehouse

# Far enough past any valid event time to close all windows, regardless of watermark delay.
END_OF_TIME_MS = MAX_EPOCH_MS + 3650 * DAY_MS

# This rule prunes a union's idle inputs from the batch plan. Spark then assumes that constants in
# the remaining inputs also hold for the stored state, which would make a join lose rows.
_UNSAFE_RULE = "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"

# Alongside its results, a stream carries one narrow row per input row: the watermark that would make it late.
_DEADLINE = "_deadline"

_log = logging.getLogger(__name__)


class Consumer:
    """A named topic consumer with its own offsets, state and event-time clock under the state directory."""

    def __init__(self, house: Warehouse, name: str):
        if house.state_dir is None:
            raise ValueError("a streaming job needs a state folder")
        self.house = house
        self.name = name
        self.folder = Folder(house.spark, house.state_dir) / name
        self.deadlines: list[DataFrame] = []
        self.has_clock = False
        self._subscription_numbers = count()

    def subscribe(self, source: Source) -> DataFrame:
        """Read the source as a stream. The starting offset is persisted on the first subscription."""
        offset_file = f"start-{next(self._subscription_numbers)}"
        if not (self.folder / offset_file).exists():
            self.folder.write_text(
                offset_file,
                source.end() if self.house.settings.starting == "latest" else "",
            )
        return source.stream(self.folder.read_text(offset_file))

    def watermarked(
        self,
        df: DataFrame,
        time_col: str,
        delay_ms: int,
        window_ms: int = 0,
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add a watermark on `time_col` that allows events to be up to `delay_ms` out of order.

        Heartbeats from this consumer's clock also advance the watermark, so an idle input need not stall the job.
        Late rows are counted with `count_late`; pass `source_df` to count source rows when one yields several.
        """
        self.count_late(df if source_df is None else source_df, time_col, window_ms)
        self.has_clock = True
        heartbeats = self._ticks.select(
            col("time").alias(time_col), lit(True).alias("_is_tick")
        )
        # Spark drops rows exactly at the watermark; the extra millisecond keeps them.
        watermarked_df = df.unionByName(
            heartbeats, allowMissingColumns=True
        ).withWatermark(time_col, f"{delay_ms + 1} milliseconds")
        # Besides reporting each input's progress, observe() stops the optimizer from pushing
        # downstream filters below the watermark, where they would remove the heartbeats.
        max_event_ms = F.max(unix_millis(time_col)).alias("newest_event_ms")
        observed_df = watermarked_df.observe(
            f"input_{len(self.deadlines)}", max_event_ms
        )
        return observed_df.filter(col("_is_tick").isNull()).drop("_is_tick")

    def timed_by_ts(
        self,
        df: DataFrame,
        delay_ms: int,
        window_ms: int,
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add a watermarked `event_time` column derived from the epoch milliseconds in `ts`."""
        events, source_events = (
            input_df.withColumn("event_time", epoch_ms_to_timestamp(col("ts")))
            for input_df in (df, df if source_df is None else source_df)
        )
        return self.watermarked(
            events, "event_time", delay_ms, window_ms, source_events
        )

    def count_late(self, df: DataFrame, time_col: str, window_ms: int = 0) -> None:
        """Count input rows that arrive after the watermark has reached their `time_col`, or their window's end."""
        deadline = col(time_col)
        if window_ms:
            deadline = timestamp_millis(
                floor_ms(unix_millis(time_col), window_ms) + window_ms
            )
        self.deadlines.append(
            df.select(unix_micros(deadline).alias(_DEADLINE)).dropna()
        )

    def late_watermark_ms(self, batch_id: int) -> int:
        """Return the watermark a batch uses to drop late rows, read from the previous batch's offset log."""
        if not batch_id:
            return 0
        _, metadata, *_ = (
            (self.folder / "checkpoint" / "offsets")
            .read_text(str(batch_id - 1))
            .splitlines()
        )
        return json.loads(metadata)["batchWatermarkMs"]

    def advance(self, epoch_ms: int) -> None:
        """Write a heartbeat that advances event time to `epoch_ms` on all inputs, including idle ones."""
        (self.folder / "clock").write_text(f"tick-{epoch_ms}", str(epoch_ms))

    def close(self) -> None:
        """Signal end of input, so all pending results are finalized and any subsequent row is late."""
        self.advance(END_OF_TIME_MS)

    @cached_property
    def _ticks(self) -> DataFrame:
        lines = self.house.spark.readStream.text((self.folder / "clock").create().path)
        return lines.select(timestamp_millis(col("value").cast("bigint")).alias("time"))


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame (`rows`) and the function that writes each non-empty micro-batch.

    After a failure, Spark retries the last batch with the same batch ID, so `write` must be
    idempotent. It receives a cached batch and may read it several times. Expensive per-row work
    belongs in `parse`, which runs once, after the batch is rebalanced across cores. With `waits`
    set, the job emits rows when the watermark passes them, even if no new data arrives. The global
    watermark is the minimum across inputs, or the maximum if `follows_fastest` is set.
    """

    consumer: Consumer
    rows: DataFrame
    write: Callable[[DataFrame, int], object]
    output_mode: str = "append"
    waits: bool = False
    follows_fastest: bool = False
    parse: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        interval_ms: int | None = 0,
        after_batch: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval of `interval_ms`, or with `availableNow` if it is None."""
        house = self.consumer.house
        self._claim_outputs()
        trigger = (
            {"availableNow": True}
            if interval_ms is None
            else {"processingTime": f"{interval_ms} milliseconds"}
        )
        excluded_rules = house.spark.conf.get("spark.sql.optimizer.excludedRules", None)
        conf_overrides = {
            "spark.sql.optimizer.excludedRules": (
                f"{excluded_rules},{_UNSAFE_RULE}" if excluded_rules else _UNSAFE_RULE
            ),
            "spark.sql.shuffle.partitions": str(state_partitions(house)),
            "spark.sql.streaming.multipleWatermarkPolicy": (
                "max" if self.follows_fastest else "min"
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(self.waits),
        }

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._process(batch, batch_id)
            after_batch()

        with overridden(house.spark, conf_overrides):
            return (
                union_all([self.rows, *self.consumer.deadlines])
                .writeStream.outputMode(self.output_mode)
                .queryName(f"{self.consumer.name}_{uuid4().hex[:8]}")
                .option(
                    "checkpointLocation", (self.consumer.folder / "checkpoint").path
                )
                .foreachBatch(process_batch)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> StreamingQuery:
        """Resume from the checkpoint, process all available input, and return the terminated query."""
        query = self.start(interval_ms=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            self.report_late_rows(query)
        return query

    def drain(self) -> StreamingQuery:
        """Process the remaining input in a final run and flush all pending results."""
        settings = self.consumer.house.settings
        if self.waits:
            # With rate limiting, the final watermark would otherwise make the rest of the backlog late.
            if settings.max_batch_bytes or settings.max_batch_messages:
                self.catch_up()
            self.consumer.close()
        return self.catch_up()

    def report_late_rows(self, query: StreamingQuery) -> None:
        """Save recent late-row counts for a deduplication-only job, where Spark's metric counts input rows."""
        if not self.consumer.deadlines:
            for progress in query.recentProgress:
                late_count = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                self._save_late_rows(late_count, progress.batchId)

    def late_rows(self) -> int:
        """Count the input rows dropped as late across all runs. Each batch's count is saved before it commits."""
        late_dir = self.consumer.folder / "late"
        return sum(int(late_dir.read_text(name)) for name in late_dir.names())

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with _rebind_to_session(self.consumer.house.spark, batch) as input_df:
            # Counting evaluates the whole batch, which commits its state even if nothing is written.
            with cached(
                self.parse(rebalance_batch(input_df)) if self.parse else input_df
            ) as df:
                result_df, result_count = (
                    self._sort_out(df, batch_id)
                    if self.consumer.deadlines
                    else (df, df.count())
                )
                if result_count:
                    self.write(result_df, batch_id)

    def _sort_out(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Save the batch's late-row count, and return its result rows and their count."""
        deadline = col(_DEADLINE)
        is_late = deadline <= 1000 * self.consumer.late_watermark_ms(batch_id)
        result_count, late_count = df.agg(
            count_if(deadline.isNull()), count_if(is_late)
        ).first()
        self._save_late_rows(late_count, batch_id)
        return df.filter(deadline.isNull()).drop(_DEADLINE), result_count

    def _save_late_rows(self, late_count: int, batch_id: int) -> None:
        late_dir = self.consumer.folder / "late"
        name = f"batch-{batch_id}"
        if late_count and not (late_dir / name).exists():
            _log.warning(
                "%s dropped %d late rows in %s", self.consumer.name, late_count, name
            )
            late_dir.write_text(name, str(late_count))

    def _claim_outputs(self) -> None:
        """Reject outputs written with another state directory, whose batch IDs would cause new batches to be skipped."""
        state_dir = self.consumer.folder
        writers_dir = self.consumer.house.folder("_writers")
        state_dir.write_text("identity", uuid4().hex)
        writer_id = state_dir.read_text("identity")
        writers_dir.write_text(self.consumer.name, writer_id)
        if writers_dir.read_text(self.consumer.name) != writer_id:
            raise RuntimeError(
                f"{self.consumer.name} wrote to {self.consumer.house.output_dir} with another state "
                "folder; resume with that one, or choose a new output folder"
            )


def state_partitions(house: Warehouse) -> int:
    """Return the number of state partitions, defaulting to the shuffle partition count.

    The default is capped at the core count only in local mode, since a cluster may scale up later.
    """
    sc = house.spark.sparkContext
    with SESSION_LOCK:
        shuffle_partitions = int(house.spark.conf.get("spark.sql.shuffle.partitions"))
    default = (
        min(shuffle_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else shuffle_partitions
    )
    return house.settings.state_partitions or default


def run_stages(stages: Sequence[Sequence[StreamJob]], drain: bool = False) -> None:
    """Run the stages in order on all available upstream output. Jobs within a stage run concurrently."""
    for jobs in stages:
        run_concurrently(
            jobs[0].rows.sparkSession,
            *(job.drain if drain else job.catch_up for job in jobs),
        )


def make_append_writer(
    topic: Topic, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable[[DataFrame, int], object]:
    """Return a batch writer that applies `transform` to each batch and appends the result to the topic."""
    return lambda batch, batch_id: topic.append(
        transform(batch), batch_segment(batch_id)
    )


@contextmanager
def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch bound to `spark`, since a streaming query's session disables adaptive query execution."""
    view_name = f"batch_{uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
