"""Streaming tests with handcrafted micro-batches. Each step restarts its job from the checkpoint."""

from dataclasses import replace

import pytest

from tests.support import (
    assert_rows_equal,
    change,
    make_click_event,
    append_input_segment,
    epoch_ms,
    fact,
    frame,
    line,
    page,
    rule,
    local_time_string,
)
from tillflow import schemas
from tillflow.session import overridden
from tillflow.streaming import dashboards, database, events, traffic
from tillflow.streaming.declared import DeclaredTable, capture_table

DAY_SECONDS = 86_400
STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}


def step(house, *builders, **tables):
    """Append input rows, run each job in order until caught up, and return the last job's state row count."""
    append_input_segment(house.input_dir, **tables)
    with overridden(house.spark, STATE_ROW_TRACKING_CONF):
        queries = [build_job(house).catch_up() for build_job in builders]
    return sum(state.numRowsTotal for state in queries[-1].lastProgress.stateOperators)


def crash_before_commit(job):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""

    def write_then_fail(batch_df, batch_id):
        job.write(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    with pytest.raises(Exception, match="lost before the commit"):
        replace(job, write=write_then_fail).catch_up()


def with_cache_loss(build_job):
    """Wrap a job builder to evict cached blocks before each batch write, simulating executor loss."""

    def build_with_cache_loss(house):
        job = build_job(house)
        context = house.spark.sparkContext._jsc

        def evict_then_write(batch_df, batch_id):
            for rdd_id in context.getPersistentRDDs():
                context.sc().env().blockManager().master().removeRdd(rdd_id, True)
            job.write(batch_df, batch_id)

        return replace(job, write=evict_then_write)

    return build_with_cache_loss


def make_new_visitor_log(seq, mid):
    return line(seq, {"common": {"mid": mid, "is_new": "1"}, "ts": 1, "page": {}})


def column(house, topic, name="seq"):
    return sorted(row[0] for row in house.read(topic).select(name).collect())


def test_crash_recovery_preserves_is_new_flag_without_duplicates(warehouse):
    house = warehouse()
    append_input_segment(
        house.input_dir,
        app_log=[make_new_visitor_log(2, "a"), make_new_visitor_log(1, "a")],
    )
    crash_before_commit(traffic.clean_logs(house))
    step(
        house,
        traffic.clean_logs,
        app_log=[make_new_visitor_log(3, "a"), make_new_visitor_log(4, "b")],
    )
    assert_rows_equal(
        house.read("clean_page_log").select("seq", "is_new"), enumerate("1001", 1)
    )


def test_starting_from_latest_archives_only_new_lines_by_ingest_date(warehouse):
    house = warehouse(starting="latest")
    step(house, traffic.archive_raw_log, app_log=[line(1, "before")])
    step(
        house,
        traffic.archive_raw_log,
        app_log=[line(2, " a\n", seconds=-1), line(3, "")],
    )
    assert house.folder("log_archive").names() == ["2024-02-29", "2024-03-01"]
    assert (
        column(house, "log_archive", "payload")
        == column(house, "raw_log", "payload")
        == ["", " a\n"]
    )


def test_rejects_reusing_output_with_different_state_dir(warehouse, tmp_path):
    house = warehouse()
    step(house, traffic.archive_raw_log, app_log=[line(1, "kept")])
    with pytest.raises(RuntimeError, match="another state"):
        traffic.archive_raw_log(
            replace(house, state_dir=str(tmp_path / "fresh"))
        ).catch_up()


def test_unique_visits_emit_immediately_and_evict_expired_state(warehouse):
    house, job = warehouse(), traffic.unique_visits
    assert (
        step(house, job, page_log=[page(2, 1, entry=True), page(1, 5, entry=True)]) == 1
    )
    assert column(house, "unique_visits") == [1]
    step(
        house,
        job,
        page_log=[page(3, 9, entry=True), page(4, 3 * DAY_SECONDS, entry=True)],
    )
    assert step(house, job, page_log=[page(5, 3 * DAY_SECONDS, entry=True)]) == 1
    step(house, job, page_log=[page(6, 2, entry=True)])
    assert column(house, "unique_visits") == [1, 4] and job(house).late_rows() == 1


def test_bounces_wait_for_out_of_order_events_and_time_out_idle_devices(warehouse):
    house, job = warehouse(), traffic.bounces
    step(
        house,
        job,
        page_log=[
            page(1, 0, "silent", True),
            page(2, 9, "busy", True),
            page(3, 18, "busy", True),
        ],
    )
    assert column(house, "bounces") == []
    step(house, job, page_log=[page(4, 17, "busy"), page(5, 22, "someone else")])
    assert column(house, "bounces") == [1]

    job(house).consumer.advance(epoch_ms(100))
    assert step(house, job, page_log=[page(6, -50, "late", True)]) == 0
    assert column(house, "bounces") == [1, 3] and job(house).late_rows() == 1


def test_rule_changes_apply_at_runtime_but_not_retroactively(warehouse):
    house = warehouse()
    append_input_segment(house.input_dir, db_changes=[change(1, "t", "c", {"id": 1})])
    query = database.route_database(house).start(interval_ms=100)
    try:
        query.processAllAvailable()
        append_input_segment(
            house.input_dir,
            rule_changes=[
                rule(3, "t insert", "kafka", "early", "id"),
                rule(5, "t insert", "kafka", "late", "id"),
            ],
            db_changes=[change(seq, "t", "c", {"id": seq}) for seq in (1, 2, 4, 6)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        house.read("facts").select("seq", "sink_table"), [(4, "early"), (6, "late")]
    )
    assert column(house, "routing_notes") == [1, 2]


def test_redelivery_horizon_bounds_deduplication_state(warehouse):
    house = warehouse(redelivery_horizon_ms=10_000)
    job = database.ingest_changes
    step(
        house,
        job,
        db_changes=[change(1, "t", "c"), change(1, "t", "c"), change(100, "t", "c")],
    )
    assert step(house, job, db_changes=[change(100, "t", "c")]) == 1
    assert column(house, "change_envelopes") == [1, 100]


def test_snapshot_is_emitted_once_before_changes(warehouse):
    house = warehouse(tables=("user_info",), snapshot_time=local_time_string(2))
    feed = [change(seq, "user_info", "u", {"id": 5}) for seq in (1, 2, 3)]
    step(
        house,
        database.snapshot_then_changes,
        user_info=[{"id": 5}],
        db_changes=feed[:2],
    )
    step(house, database.snapshot_then_changes, db_changes=feed[1:])
    assert_rows_equal(
        house.read("captured_rows").select("phase", "seq"),
        [("snapshot", 0), ("change", 2), ("change", 3)],
    )
    assert house.folder("captured_rows").names()[0] == "backfill"


def test_stale_change_does_not_restore_deleted_mirror_row(warehouse):
    house = warehouse()
    feed = [
        change(5, "t", "d", None, {"id": 1}),
        change(6, "t", "u", {"id": 2, "a": "x"}),
    ]
    step(house, database.mirror_database, db_changes=feed)
    assert_rows_equal(
        database.mirror(house).read().select("id", "fields.a"), [(2, "x")]
    )
    feed = [change(4, "t", "c", {"id": 1}), change(7, "t", "u", {"id": 2, "a": None})]
    step(house, database.mirror_database, db_changes=feed)
    assert_rows_equal(
        database.mirror(house).read().select("id", "fields.a"), [(2, None)]
    )


def test_allowlist_refreshes_from_user_table_and_reports_invalid_events(
    warehouse, capsys
):
    house = warehouse(poll_interval_ms=0, preview_rows=5)
    job = events.allowlisted_events
    lines = [
        line(1, {"userID": "1"}),
        line(2, {"userID": "2"}),
        line(3, {"userID": "1", "productID": "none"}),
    ]
    step(house, job, user_info=[{"id": 1}], user_events=lines)
    step(
        house,
        job,
        user_info=[{"id": 2}],
        user_events=[
            line(4, {"userID": 2, "productID": "8"}),
            line(5, {"userID": " 1"}),
        ],
    )
    assert_rows_equal(
        house.read("allowlisted_events").select("seq", "product_id"), [(1, 0), (4, 8)]
    )
    assert_rows_equal(
        house.read("bad_user_events").select("seq", "verdict"), [(3, "bad_product")]
    )
    assert "|allowlisted|" in capsys.readouterr().out


def test_midnight_poll_fully_replaces_previous_snapshot(warehouse):
    house = warehouse()
    job = events.polled_events(house)

    def make_user_events(seq, seconds):
        return [
            line(seq + user_id, {"userID": str(user_id)}, seconds) for user_id in (1, 2)
        ]

    user_delete = change(5, "user_info", "d", None, {"id": 1})
    user_insert = change(DAY_SECONDS - 1, "user_info", "c", {"id": 2})
    step(
        house,
        lambda _: job,
        user_info=[{"id": 1}],
        db_changes=[user_delete],
        user_events=make_user_events(10, 60),
    )
    step(
        house,
        lambda _: job,
        db_changes=[user_insert],
        user_events=make_user_events(20, DAY_SECONDS - 0.5)
        + make_user_events(30, DAY_SECONDS),
    )
    assert column(house, "polled_events") == [11, 21, 32]


def test_late_order_updates_revenue_for_its_order_date_once(warehouse):
    house = warehouse()
    append_input_segment(
        house.input_dir,
        order_info=[
            fact(1, 9, user_id=5, total_amount="1"),
            fact(2, 0, create_time=""),
        ],
    )
    crash_before_commit(dashboards.running_revenue(house))
    next_batch = [
        fact(3, 9 * DAY_SECONDS, id=1),
        fact(4, 0, id=2),
        fact(5, 3, user_id=5, total_amount="2"),
    ]
    step(house, dashboards.running_revenue, order_info=next_batch)
    assert_rows_equal(
        dashboards.revenue_table(house).read().drop("load_ct"),
        [("2024-03-01", None, 2, 3, local_time_string(9), 1)],
    )


def test_sku_outside_top_n_can_enter_ranking_in_later_batch(warehouse):
    house = warehouse()
    step(
        house,
        dashboards.trending_skus,
        page_log=[
            make_click_event(seq, 0, sku) for seq, sku in enumerate([1, 1, 1, 2, 3, 4])
        ],
    )
    step(house, dashboards.trending_skus, page_log=[make_click_event(9, 1, 4)])
    ranking_df = dashboards.trending_table(house).read()
    assert_rows_equal(
        ranking_df.select("rank_no", "sku_id", "click_ct"),
        [(1, 1, 3), (2, 4, 2), (3, 2, 1)] * 6,
    )


def test_trending_horizon_evicts_old_counts_but_retains_rankings(warehouse):
    house = warehouse(trending_horizon_ms=1000)
    step(
        house,
        dashboards.trending_skus,
        page_log=[make_click_event(1, 0, 1), make_click_event(2, DAY_SECONDS, 2)],
    )
    assert (
        step(
            house,
            dashboards.trending_skus,
            page_log=[make_click_event(3, DAY_SECONDS, 2)],
        )
        == 6
    )
    assert_rows_equal(
        dashboards.trending_table(house).read().select("sku_id", "click_ct"),
        [(1, 1), (2, 2)] * 6,
    )


def test_cart_totals_reflect_sku_updates_and_deletes(warehouse):
    house = warehouse()

    def make_cart_change(seq, op, row_id, sku):
        row = {"id": row_id, "sku_id": sku, "user_id": 5, "sku_num": 2}
        return change(
            seq, "cart_info", op, *((None, row) if op == "d" else (row, None))
        )

    step(
        house,
        dashboards.cart_totals,
        db_changes=[
            make_cart_change(1, "c", 1, 10),
            make_cart_change(2, "c", 2, 20),
            make_cart_change(4, "d", 3, 30),
        ],
    )
    append_input_segment(
        house.input_dir,
        db_changes=[make_cart_change(5, "u", 1, 20), make_cart_change(3, "c", 3, 30)],
    )
    crash_before_commit(dashboards.cart_totals(house))
    step(house, dashboards.cart_totals)
    assert_rows_equal(
        dashboards.cart_totals_table(house).read().drop("seq"), [(20, 2, 1, 4)]
    )


def append_orders(house, segment, *seconds):
    rows = [
        {"order_id": 1, "create_time": local_time_string(second)} for second in seconds
    ]
    house.topic("order_wide").append(
        frame(house.spark, schemas.ORDER_WIDE, rows), segment
    )


def crash_after_counting(job):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        job.start(None, after_batch=lambda: 1 / 0).awaitTermination()


@pytest.mark.parametrize("job", [traffic.visitor_stats])
def test_page_events_close_windows_when_not_waiting_for_idle_inputs(warehouse, job):
    house = warehouse(wait_for_idle_inputs=False)
    step(house, job, page_log=[make_click_event(1, 3, 7), make_click_event(2, 60, 7)])
    assert column(house, job.__name__, "stt") == [local_time_string(0)]


def test_lower_seq_in_later_batch_is_not_treated_as_first_occurrence(warehouse):
    house = warehouse()
    jobs = (traffic.clean_logs, dashboards.running_revenue, traffic.unique_visits)
    for seq in (10, 5):
        order = fact(seq, 0, id=1, total_amount="7")
        step(
            house,
            *jobs,
            page_log=[page(seq, 0, entry=True)],
            order_info=[order],
            app_log=[make_new_visitor_log(seq, "a")],
        )
    assert column(house, "unique_visits") == [10]
    assert_rows_equal(
        dashboards.revenue_table(house).read().select("order_ct", "order_amount"),
        [(1, 7)],
    )
    assert_rows_equal(
        house.read("clean_page_log").select("seq", "is_new"), [(10, "1"), (5, "0")]
    )


def test_each_log_line_is_read_once(warehouse):
    house = warehouse()
    append_input_segment(
        house.input_dir, app_log=[make_new_visitor_log(seq, "a") for seq in range(30)]
    )
    assert (
        sum(
            progress.numInputRows
            for progress in traffic.clean_logs(house).catch_up().recentProgress
        )
        == 30
    )


def test_drain_processes_backlog_in_bounded_batches_before_final_watermark(warehouse):
    house = warehouse(max_batch_bytes=1)
    for seq in range(3):
        append_input_segment(
            house.input_dir,
            page_log=[
                page(seq, 0, page_id="good_list", item_type="keyword", item="lamp")
            ],
        )
    job = traffic.keyword_stats(house)
    assert job.drain().lastProgress.batchId > 3
    assert column(house, "keyword_stats", "ct") == [3] and not job.late_rows()


def test_declared_table_is_captured_once_and_queryable_by_name(warehouse):
    house = warehouse(snapshot_time=local_time_string(2))
    table_spec = DeclaredTable(
        "shop",
        "coupon",
        schemas.build_schema(code=schemas.TEXT, worth=schemas.MONEY),
        key="code",
    )
    snapshot_df = frame(
        house.spark,
        "code string, worth string, other int",
        [("a", "1.5", 0), (None, "2", 0)],
    )
    before = {"code": "a", "worth": 1.5}
    after = {"code": "a", "worth": "much"}
    append_input_segment(
        house.input_dir,
        db_changes=[
            change(1, "coupon", "c", before),
            change(2, "coupon", "u", after, before),
        ],
    )
    crash_before_commit(capture_table(house, table_spec, snapshot_df))
    step(
        house,
        lambda _: capture_table(house, table_spec, snapshot_df),
        db_changes=[change(2, "coupon", "u", after, before)],
    )
    assert_rows_equal(
        house.spark.sql("SELECT phase, seq, is_add, string(worth) FROM coupon"),
        [
            ("snapshot", 0, True, "1.50"),
            ("change", 2, False, "1.50"),
            ("change", 2, True, None),
        ],
    )
