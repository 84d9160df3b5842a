"""Backfills that replay stored input tables through running streaming jobs in arrival order.

Each `replay_span_ms` interval of arrival time, measured from the first arrival, is one micro-batch for every
job. Which rows are late therefore depends only on the data and settings, not on data volume or the cluster.
Jobs that are insensitive to ordering and batch boundaries skip the replay and read their tables in place.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import replace
from functools import partial
from math import isqrt
from threading import Event, Semaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_millis
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.rows import union_all, with_range_bucket
from tillflow.session import run_concurrently
from tillflow.sources.topics import batch_segment
from tillflow.storage import create_scratch_staging_dir
from tillflow.streaming.job import StreamJob, run_stages, state_partitions
from tillflow.warehouse import Warehouse

JobBuilder = Callable[[Warehouse], StreamJob]

# Every state partition is committed in every micro-batch, so use few partitions for small inputs.
_MIN_BYTES_PER_PARTITION = 256 << 10
_MIN_PARTITIONS = 2
_POLL_MS = 50
_BACKLOG_BATCH_BYTES = 256 << 30


class Replay:
    """Splits input tables into batches by arrival time and publishes them one at a time.

    Jobs must be built on `self.house`, whose inputs point to the published batches. Multiple tables share
    the same time boundaries so that they advance together. A single table preserves `seq` order by
    splitting before the first `seq` of each interval. Closing the replay deletes the staged batches.
    """

    def __init__(self, house: Warehouse, inputs: Sequence[str]):
        self._inputs = inputs
        self._scratch = create_scratch_staging_dir(house.spark, "replay")
        self._folder = self._scratch.folder
        self._batches = self._cut(
            {name: house.read(name) for name in inputs}, house.settings.replay_span_ms
        )

        num_partitions = _estimate_state_partitions(house, inputs, self._batches)
        settings = replace(
            house.settings, state_partitions=num_partitions, max_batch_bytes=None
        )
        replay_locations = {
            name: (self._folder / name).create().path for name in inputs
        }
        self.house = replace(
            house, settings=settings, locations={**house.locations, **replay_locations}
        )

    def __iter__(self) -> Iterator[bool]:
        """Publish each batch, table by table in input order, and yield whether it is the last."""
        for batch_id in range(self._batches):
            for name in self._inputs:
                partition_dir = self._folder / "pending" / name / f"batch={batch_id}"
                if partition_dir.exists():
                    (self._folder / name).adopt(partition_dir, batch_segment(batch_id))
            yield batch_id == self._batches - 1

    def close(self) -> None:
        self._scratch.discard()

    def _cut(self, tables: Mapping[str, DataFrame], span_ms: int) -> int:
        """Write the tables partitioned by batch and return the batch count. Empty intervals are skipped."""
        timestamped_dfs = {name: _with_arrival_time(df) for name, df in tables.items()}
        first_df, *other_dfs = timestamped_dfs.values()
        order_col = "seq" if "seq" in first_df.columns and not other_dfs else "arrival"
        arrivals_df = union_all(
            df.select("arrival", col(order_col).alias("start"))
            for df in timestamped_dfs.values()
        )
        span_index = floor(
            (col("arrival") - arrivals_df.select(F.min("arrival")).scalar()) / span_ms
        )
        # Collects one row per interval, so the result size is bounded by the input's time range.
        spans = (
            arrivals_df.withColumn("span", span_index)
            .groupBy("span")
            .agg(F.min("start"))
            .collect()
        )
        boundaries = sorted({start for _, start in spans})[1:]

        def write_batches(name: str) -> None:
            batched_df = with_range_bucket(
                timestamped_dfs[name], order_col, boundaries, "batch"
            ).drop("arrival")
            batched_df.write.partitionBy("batch").parquet(
                (self._folder / "pending" / name).path
            )

        run_concurrently(
            self._folder.spark, *(partial(write_batches, name) for name in tables)
        )
        return len(boundaries) + 1


class _PacedJob:
    """A streaming job that stays active throughout a replay and processes one micro-batch per step.

    Without synchronization, a watermarked job could read one input while another is still being written,
    making lateness nondeterministic. It therefore pauses after each micro-batch until the next step.
    """

    def __init__(self, job: StreamJob):
        self._job = job
        self._query: StreamingQuery | None = None
        self._pauses = job.consumer.has_clock
        self._paused = Event()
        self._resume = Semaphore(0)

    def step(self, batch_id: int, is_last: bool) -> None:
        if is_last and self._job.waits:
            self._job.consumer.close()
        elif self._pauses:
            # A near-epoch heartbeat triggers a micro-batch even with no new input, without advancing the watermark.
            self._job.consumer.advance(batch_id)
        self._pauses &= not is_last
        self._paused.clear()
        if self._query is None:
            self._query = self._job.start(_POLL_MS, self._pause)
        else:
            self._resume.release()

        if not self._pauses:
            self._query.processAllAvailable()
        while self._pauses and not self._paused.wait(_POLL_MS / 1000):
            if not self._query.isActive:
                raise self._query.exception() or RuntimeError(
                    f"{self._job.consumer.name} was stopped"
                )

    def close(self) -> None:
        self._pauses = False
        self._resume.release()
        if self._query is not None:
            self._query.stop()
            self._job.report_late_rows(self._query)

    def _pause(self) -> None:
        if self._pauses:
            self._paused.set()
            self._resume.acquire()


def run_to_end(
    house: Warehouse, inputs: Sequence[str], *stages: JobBuilder | Sequence[JobBuilder]
) -> None:
    """Replay `inputs` through concurrently running jobs and flush pending state at the end.

    For each batch, a stage reads the output of its upstream stages. Jobs within a stage run in parallel.
    """
    with ExitStack() as stack:
        replay = stack.enter_context(closing(Replay(house, inputs)))
        paced_stages = []
        for stage in stages:
            build_tasks = (
                partial(builder, replay.house)
                for builder in ([stage] if callable(stage) else stage)
            )
            paced_stages.append(
                [
                    stack.enter_context(closing(_PacedJob(job)))
                    for job in run_concurrently(house.spark, *build_tasks)
                ]
            )
        for batch_id, is_last in enumerate(replay):
            for jobs in paced_stages:
                run_concurrently(
                    house.spark, *(partial(job.step, batch_id, is_last) for job in jobs)
                )


def run_in_any_order(
    house: Warehouse, inputs: Sequence[str], *builders: JobBuilder
) -> None:
    """Run jobs in parallel directly on the files of `inputs`, avoiding the copy that a replay makes.

    Results must not depend on ordering or batch boundaries. Horizons are disabled, so no row is late.
    """
    settings = replace(
        house.settings,
        state_partitions=_estimate_state_partitions(house, inputs, 1),
        max_batch_bytes=house.settings.max_batch_bytes or _BACKLOG_BATCH_BYTES,
        redelivery_horizon_ms=None,
        trending_horizon_ms=None,
    )
    run_stages([[builder(replace(house, settings=settings)) for builder in builders]])


def _estimate_state_partitions(
    house: Warehouse, inputs: Sequence[str], num_batches: int
) -> int:
    """Estimate the number of state partitions for a backfill.

    The count grows linearly with batch size up to one per core, then with its square root. Every task of
    a stateful operator reports a metric for each state store partition, so the metrics sent to the
    driver per batch grow quadratically with the partition count.
    """
    partitions_by_size = (
        sum(house.folder(name).size() for name in inputs)
        // num_batches
        // _MIN_BYTES_PER_PARTITION
    )
    num_cores = house.spark.sparkContext.defaultParallelism
    target_partitions = max(
        min(partitions_by_size, num_cores), isqrt(partitions_by_size), _MIN_PARTITIONS
    )
    return house.settings.state_partitions or min(
        state_partitions(house), target_partitions
    )


def _with_arrival_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "arrival",
        unix_millis("ingest_time" if "ingest_time" in df.columns else "commit_time"),
    )
