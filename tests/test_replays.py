"""Multi-batch replays drop only late rows, whether the stream runs continuously or is restarted."""

from collections import Counter
from contextlib import closing

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    checks_in_background,
    database,
    append_input_segment,
    fact,
    page,
)
from tillflow.queries.shared import build_sql_statement
from tillflow.registry import discover_queries
from tillflow.streaming import replay

QUERIES = discover_queries()

# Streams whose result must be independent of batch boundaries, mapped to their reference SQL statement.
EXACT_REPLAYS = {
    "archive_raw_log": "archive_raw_log",
    "clean_logs": "clean_logs",
    "ingest_changes": "ingest_changes",
    "route_database": "route_database",
    "upsert_dimensions": "upsert_dimensions",
    "snapshot_then_changes": "snapshot_then_changes",
    "to_retract_stream": "to_retract_stream",
    "changelog_table": "changelog_table",
    "json_table": "json_table",
    "allowlisted_events": "allowlisted_events",
    "polled_snapshot": "polled_snapshot",
    "running_revenue_stream": "running_revenue",
    "trending_skus_stream": "trending_skus",
    "cart_totals_stream": "cart_totals",
    "capture_declared_tables": "capture_declared_tables",
}

# Adds `lag_ms` to each event: how far it lags behind the maximum event time seen as of its arrival.
LAG_VIEWS_SQL = """
    CREATE VIEW page_lags AS SELECT *, max(ts) OVER (ORDER BY seq) - ts AS lag_ms FROM page_log;
    CREATE VIEW fact_lags AS
    SELECT *, max(ts) OVER (ORDER BY ingest_time) - ts AS lag_ms
    FROM (SELECT *, coalesce(epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) - 28800000, arrival) AS ts
          FROM (SELECT id AS order_id, create_time, ingest_time, NULL AS arrival FROM order_info
                UNION ALL SELECT order_id, create_time, ingest_time, NULL FROM order_detail
                UNION ALL SELECT order_id, create_time, ingest_time, epoch_ms(ingest_time) FROM payment_info));
    CREATE VIEW troubled_facts AS
    SELECT * FROM fact_lags WHERE order_id IN (SELECT order_id FROM fact_lags WHERE lag_ms > 0);
    CREATE VIEW event_lags AS
    SELECT ts, ingest_time, max(ts) OVER (ORDER BY ingest_time) - ts AS lag_ms
    FROM (SELECT ts, ingest_time FROM page_log
          UNION ALL SELECT ts, ingest_time FROM fact_lags
          UNION ALL SELECT epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) - 28800000, ingest_time
                    FROM product_actions);
    CREATE MACRO window_of(ts) AS time_bucket(INTERVAL 10 SECOND, epoch_ms(ts + 28800000))::VARCHAR;
"""
_AFFECTED_ORDER_FILTER = "order_id IN (SELECT order_id FROM troubled_facts)"
_AFFECTED_WINDOW_FILTER = "stt IN (SELECT window_of(ts) FROM troubled_facts)"

# Streams that may drop late rows: the reference statement and a predicate for the rows late data may affect.
TOLERANT_REPLAYS = {
    "unique_visits_stream": (
        "unique_visits",
        "mid IN (SELECT mid FROM page_lags WHERE lag_ms >= 86400000)",
    ),
    "bounces_stream": (
        "bounces",
        """EXISTS (SELECT 1 FROM page_lags p
                   WHERE lag_ms > 1000 AND p.mid = result.mid AND p.ts BETWEEN result.ts AND result.ts + 10000)""",
    ),
    "consecutive_matches_stream": (
        "consecutive_matches",
        """EXISTS (SELECT 1 FROM page_lags p
                   WHERE lag_ms > 1000 AND p.mid = result.mid AND p.ts BETWEEN first_ts AND last_ts)""",
    ),
    "visitor_stats_stream": (
        "visitor_stats",
        "stt IN (SELECT window_of(unnest([ts, ts - 10000])) FROM page_lags WHERE lag_ms > 1000)",
    ),
    "keyword_stats_stream": (
        "keyword_stats",
        "stt IN (SELECT window_of(ts) FROM page_lags WHERE lag_ms > 11000)",
    ),
}

KEY_COLUMNS = {
    "unique_visits_stream": "mid, dt",
    "bounces_stream": "seq",
    "consecutive_matches_stream": "run_length, first_seq",
    "visitor_stats_stream": "stt, vc, ch, ar, is_new",
    "keyword_stats_stream": "stt, keyword",
}
# Counts that must fall between their values excluding and including late rows.
COUNT_COLUMNS = {
    "visitor_stats_stream": "pv_ct sv_ct",
    "keyword_stats_stream": "ct",
}
ON_TIME_FILTERS = {
    "page_log": """seq IN (SELECT seq FROM page_lags WHERE lag_ms <= 11000)
                   AND ingest_time NOT IN (SELECT ingest_time FROM event_lags WHERE lag_ms > 2000)""",
    "product_actions": "ingest_time NOT IN (SELECT ingest_time FROM event_lags WHERE lag_ms > 2000)",
    **dict.fromkeys(
        ("order_info", "order_detail", "payment_info"),
        "ingest_time NOT IN (SELECT ingest_time FROM fact_lags WHERE lag_ms > 0)",
    ),
}


def counts_by_key(conn, name, query):
    measures = COUNT_COLUMNS[name].split()
    rows = conn.sql(
        f"SELECT ({KEY_COLUMNS[name]}), {', '.join(measures)} FROM ({query})"
    ).fetchall()
    return Counter(
        {
            (key, measure): count
            for key, *counts in rows
            for measure, count in zip(measures, counts)
        }
    )


def assert_matches_with_tolerance(name, result_df, input_dir):
    reference_sql = build_sql_statement(TOLERANT_REPLAYS[name][0])
    affected_filter = TOLERANT_REPLAYS[name][1]
    conn = database(input_dir).execute(LAG_VIEWS_SQL)
    conn.register("streamed", result_df.toArrow())
    actual, expected = (
        to_multiset(
            conn.sql(
                f"SELECT * FROM ({query}) result WHERE ({affected_filter}) IS NOT TRUE"
            ).fetchall()
        )
        for query in ("FROM streamed", reference_sql)
    )
    assert expected and actual == expected

    if name in KEY_COLUMNS:
        assert (
            max(
                to_multiset(
                    conn.sql(f"SELECT {KEY_COLUMNS[name]} FROM streamed").fetchall()
                ).values()
            )
            == 1
        )
    else:
        assert to_multiset(conn.sql("FROM streamed").fetchall()) <= to_multiset(
            conn.sql(reference_sql).fetchall()
        )
    if name in COUNT_COLUMNS:
        upper_bounds = counts_by_key(conn, name, reference_sql)
        for table, condition in ON_TIME_FILTERS.items():
            conn.execute(
                f"CREATE TABLE punctual_{table} AS FROM {table} WHERE {condition}"
            )
        for table in ON_TIME_FILTERS:
            conn.table(f"punctual_{table}").create_view(table)
        lower_bounds = counts_by_key(conn, name, reference_sql)
        assert (
            lower_bounds
            and lower_bounds
            <= counts_by_key(conn, name, "FROM streamed")
            <= upper_bounds
        )


class RestartedJob:
    """Restarts the job from its checkpoint for each replay step."""

    def __init__(self, job):
        self.job = job

    def step(self, step_number, is_last):
        (self.job.drain if is_last else self.job.catch_up)()

    def close(self):
        pass


@pytest.fixture(scope="class")
def running(request, spark, odd_dir):
    def check(name):
        assert_matches_with_tolerance(name, QUERIES[name](spark, odd_dir), odd_dir)

    with checks_in_background(request, check) as futures:
        yield futures


@pytest.fixture(scope="class")
def restarted(request, spark, odd_dir):
    def check(name):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir),
            build_sql_statement(EXACT_REPLAYS[name]),
            odd_dir,
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "_PacedJob", RestartedJob)
        for package in ("changes", "events", "logs", "statistics"):
            patch.setattr(
                f"tillflow.queries.{package}.run_in_any_order", replay.run_to_end
            )
        with checks_in_background(request, check) as futures:
            yield futures


class TestRunning:
    @pytest.mark.parametrize("name", [*reversed(TOLERANT_REPLAYS)])
    def test_drops_only_late_rows_and_emits_no_duplicates(self, name, running, request):
        running[request.node.nodeid].result()


def test_replay_batches_by_ingest_time_and_preserves_single_table_order(warehouse):
    house = warehouse(replay_span_ms=10_000)
    arrivals = {1: 5, 2: 14, 3: 15, 4: 6, 5: 90}
    append_input_segment(
        house.input_dir,
        page_log=[page(*row) for row in arrivals.items()],
        order_info=[fact(1, 50)],
    )

    def replay_batches(*inputs):
        with closing(replay.Replay(house, inputs)) as replayer:
            visible_seqs = [
                sorted(row.seq for row in replayer.house.read("page_log").collect())
                for _ in replayer
            ]
        assert not replayer.house.folder("page_log").exists()
        return visible_seqs

    assert replay_batches("page_log") == [[1, 2], [1, 2, 3, 4], [1, 2, 3, 4, 5]]
    assert replay_batches("page_log", "order_info") == [
        [1, 2, 4],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
        [1, 2, 3, 4, 5],
    ]
