"""The full warehouse pipeline as ten concurrent streaming queries, chained through topics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillflow.session import run_concurrently
from tillflow.streaming import database, sales, traffic
from tillflow.streaming.job import StreamJob
from tillflow.streaming.replay import run_to_end
from tillflow.warehouse import Warehouse

# Each job depends only on the output of earlier stages.
WAREHOUSE_STAGES = (
    (database.ingest_changes, traffic.clean_logs),
    (database.route_database, traffic.unique_visits, traffic.bounces),
    (sales.order_wide, traffic.visitor_stats),
    (sales.payment_wide, sales.province_stats),
    (sales.product_stats,),
)
_REPORT_INTERVAL_SECONDS = 10


class Running:
    """Context manager that runs the jobs of all stages concurrently and stops them on exit."""

    def __init__(self, stages: Sequence[Sequence[StreamJob]], interval_ms: int):
        self.jobs = [job for stage in stages for job in stage]
        self._stages = stages
        self._interval_ms = interval_ms
        self._queries: dict[StreamJob, StreamingQuery] = {}

    def __enter__(self) -> "Running":
        try:
            for job in self.jobs:
                self._queries[job] = job.start(self._interval_ms)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        for job, query in self._queries.items():
            query.stop()
            job.report_late_rows(query)

    def settle(self) -> None:
        """Block until every job has processed all available input."""
        for query in self._queries.values():
            query.processAllAvailable()

    def drain(self) -> None:
        """Signal the end of the raw input and drain the stages in dependency order."""
        for stage in self._stages:
            run_concurrently(
                stage[0].rows.sparkSession,
                *(partial(self._finish, job) for job in stage)
            )

    def supervise(self) -> None:
        """Periodically report late rows until a job terminates. Raise that job's exception, if any."""
        while True:
            for job, query in self._queries.items():
                if query.awaitTermination(_REPORT_INTERVAL_SECONDS / len(self.jobs)):
                    return
                job.report_late_rows(query)

    def _finish(self, job: StreamJob) -> None:
        self._queries[job].processAllAvailable()
        if job.waits:
            job.consumer.close()
            self._queries[job].processAllAvailable()


def build_warehouse_stages(house: Warehouse) -> list[list[StreamJob]]:
    """Build the ten jobs that transform raw logs and raw changes into the three statistics tables."""
    layered_warehouse = house.layered()
    return [
        run_concurrently(
            house.spark, *(partial(build_job, layered_warehouse) for build_job in stage)
        )
        for stage in WAREHOUSE_STAGES
    ]


def replay_warehouse(house: Warehouse) -> None:
    """Replay the raw inputs, including rule changes, in batches through the full streaming pipeline."""
    run_to_end(
        house.layered(), ["rule_changes", "db_changes", "app_log"], *WAREHOUSE_STAGES
    )
