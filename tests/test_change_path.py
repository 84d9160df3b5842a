"""Test CDC ingestion, routing and replay. The unsafe names are synthetic test data."""

import json
from datetime import date
from functools import partial

import pytest

from tests.support import (
    assert_rows_equal,
    change,
    append_input_segment,
    epoch_ms,
    fact,
    frame,
    rule,
)
from tillflow import Settings, schemas
from tillflow.operators import changes, history, routing
from tillflow.plans import database
from tillflow.queries.changes import dimension_drift_report
from tillflow.sinks import dimension_store
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.streaming.database import route_database

LIFECYCLE_CHANGES = [
    change(1, "brand", "c", {"id": 1, "tm_name": "x", "logo_url": "y"}),
    change(
        2,
        "brand",
        "u",
        {"id": 1, "tm_name": "z", "logo_url": None},
        {"id": 1, "tm_name": "x", "logo_url": "y"},
    ),
    change(3, "brand", "d", None, {"id": 1, "tm_name": "z"}),
]


def run_capture_changes(spark, rows, **settings):
    return changes.capture_changes(
        frame(spark, "db_changes", rows), Settings(**settings)
    )


def test_envelopes_preserve_types_omit_nulls_and_default_missing_images_to_empty(
    warehouse, tmp_path
):
    wh = warehouse()
    insert_change = change(
        1, "brand", "c", {"id": 999999999999999999, "name": "7", "logo": None}
    )
    other_topic_changes = [
        {**change(2, "brand", "c"), "topic": "server.shop_test.brand"},
        {**change(3, "", "c"), "topic": "server.shop"},
    ]
    append_input_segment(
        wh.input_dir,
        db_changes=[
            insert_change,
            insert_change,
            change(4, "brand", None),
            *other_topic_changes,
        ],
    )
    database.ingest_changes(wh)
    files = tmp_path.glob("output/change_envelopes/*/*.json")
    [envelope] = [
        json.loads(text) for path in files for text in path.read_text().splitlines()
    ]
    assert envelope == {
        "seq": 1,
        "commit_time": "2024-02-29T16:00:01.000000Z",
        "database": "shop",
        "tableName": "brand",
        "type": "insert",
        "before": {},
        "after": {"id": 999999999999999999, "name": "7"},
    }


def test_capture_filters_by_table_and_sequence_number(spark):
    changes_df = run_capture_changes(
        spark,
        [*LIFECYCLE_CHANGES, change(4, "user", "c")],
        tables=("brand",),
        after_seq=1,
    )
    assert_rows_equal(changes_df.select("seq", "type"), [(2, "update"), (3, "delete")])


def test_update_retracts_old_row_and_adds_new_row(spark):
    retract_df = changes.to_retract_stream(
        run_capture_changes(
            spark, [*LIFECYCLE_CHANGES, change(4, "brand", "c", {"tm_name": "no id"})]
        ),
        schemas.TRADEMARK,
    )
    assert_rows_equal(
        retract_df.select("seq", "is_add", "tm_name"),
        [(1, True, "x"), (2, False, "x"), (2, True, "z"), (3, False, "z")],
    )


def test_filter_after_snapshot_requires_snapshot_time(spark):
    with pytest.raises(ValueError, match="snapshot_time"):
        changes.filter_after_snapshot(frame(spark, "db_changes", []), Settings())


def test_deleted_rule_stays_active_unless_honor_deletes_is_set(spark):
    rules = [
        rule(1, "a insert", "kafka", "first", "id"),
        rule(2, "a insert", "kafka", "second", "id", op="u"),
    ]
    rules += [
        rule(3, "a insert", "kafka", "second", "id", op="d"),
        rule(4, "b insert", "kafka", "never", "id", op="d"),
    ]
    rules_df = frame(spark, "rule_changes", rules)
    assert_rows_equal(
        routing.current_rules(rules_df).select("sink_table", "is_deleted"),
        [("second", True)],
    )
    assert routing.current_rules(rules_df, honor_deletes=True).isEmpty()

    changes_df = run_capture_changes(
        spark, [change(seq, "a", "c") for seq in (1, 2, 3, 9)]
    )
    for honor_deletes, sink_after_delete in ((False, "second"), (True, None)):
        routed_df = routing.route_changes(changes_df, rules_df, honor_deletes).select(
            "seq", "sink_table"
        )
        assert_rows_equal(
            routed_df, [(1, None), (2, "first"), (3, "second"), (9, sink_after_delete)]
        )


def test_changes_are_routed_or_recorded_with_rejection_reason(warehouse, tmp_path):
    wh = warehouse()
    rules = [
        rule(10, "a insert", "kafka", "a_facts", "id, name"),
        rule(11, "b insert", "clickhouse", "elsewhere", "id"),
        rule(12, "c insert", "kafka", "../escape", "id"),
        rule(13, "d insert", "hbase", "dim_d", "id,name", sink_extend=" SALT=2"),
        rule(14, "d update", "hbase", "dim_d", "id,name,extra"),
        rule(15, "e insert", "hbase", "dim e; drop", "id"),
    ]
    row = {"id": 1, "name": "O'Neil", "extra": "x"}
    cdc_rows = [
        change(9, "a", "c", row),
        change(20, "a", "c", row),
        change(21, "a", "d", None, row),
    ]
    cdc_rows += [change(seq, table, "c", row) for seq, table in enumerate("bcde", 22)]
    cdc_rows += [
        change(26, "d", "u", {**row, "name": "lost"}),
        change(27, "d", "u", {"name": "lost"}),
    ]
    cdc_rows += [change(28, "d", "u", {"id": 1, "name": None})]
    append_input_segment(wh.input_dir, rule_changes=rules, db_changes=cdc_rows)
    database.route_database(wh)
    database.ensure_dim_tables(wh)

    assert wh.folder("facts").names() == ["a_facts"] and not list(
        tmp_path.rglob("escape")
    )
    assert_rows_equal(wh.read("facts").select("seq", "payload"), [(20, '{"id":1}')])
    assert_rows_equal(wh.dimension_store().table("dim_d"), [("1", "O'Neil")])
    assert wh.dimension_store().layouts()["dim_d"].table_options == " SALT=2"
    assert_rows_equal(
        wh.read("refused_rules").select("seq", "problem"), [(15, "unsafe_table_name")]
    )
    assert_rows_equal(
        wh.read("routing_notes").select("seq", "route", "problem"),
        [
            (9, "unmatched", None),
            (22, "dropped", None),
            (23, "fact", "unsafe_table_name"),
            (24, "dimension", None),
            (25, "dimension", "no_table"),
            (26, "dimension", "unknown_column"),
            (27, "dimension", "no_key"),
            (28, "dimension", None),
        ],
    )


def test_dimension_rule_validation_reports_rejection_reason(spark):
    cases = {
        " id , name": None,
        "id,Name": "unsafe_column_name",
        "id,": "unsafe_column_name",
    }
    cases |= {"id,name,id": "repeated_column", "name": "key_not_listed"}
    rules_df = frame(
        spark,
        "rule_changes",
        [
            rule(seq, "t insert", "hbase", "dim_t", columns)
            for seq, columns in enumerate(cases)
        ],
    )
    assert_rows_equal(
        routing.judge_dimension_rules(rules_df).select("sink_columns", "problem"),
        cases.items(),
    )


def test_price_history_tracks_validity_ranges_and_order_lines_get_as_of_price(spark):
    prices = [
        ("u", "10.00"),
        ("u", "12"),
        ("d", None),
        ("d", None),
        ("c", "12"),
        ("u", "n/a"),
        ("u", None),
    ]
    cdc_rows = [
        change(10 * n, "sku_info", op, {"id": 1, "price": p}, {"id": 1})
        for n, (op, p) in enumerate(prices, 1)
    ]
    events_df = history.build_price_events(
        frame(spark, "sku_info", [{"id": 1, "price": "10"}]),
        run_capture_changes(spark, cdc_rows),
    )
    assert_rows_equal(
        history.build_price_history(events_df).drop("sku_id"),
        [
            (1, 10, None, epoch_ms(20)),
            (2, 12, epoch_ms(20), epoch_ms(30)),
            (3, 12, epoch_ms(50), epoch_ms(60)),
            (4, None, epoch_ms(60), None),
        ],
    )
    lines_df = frame(
        spark,
        "order_detail",
        [*(fact(t, t, sku_id=1) for t in (9, 19, 20, 30)), fact(1, 20, sku_id=2)],
    )
    assert_rows_equal(
        history.with_list_price(lines_df, events_df, "+08:00").select(
            "seq", "list_price", "price_source"
        ),
        [
            (9, 10, "snapshot"),
            (19, 10, "change"),
            (20, 12, "change"),
            (30, None, "deleted"),
            (1, None, "unknown"),
        ],
    )


def test_change_becomes_visible_at_next_poll(spark):
    snapshot_df = frame(spark, "id bigint, name string", [(1, "leaves")])
    cdc_rows = [
        change(0, "user", "d", None, {"id": 1}),
        change(-1, "user", "c", {"id": 2, "name": "joins"}),
    ]
    history_df = history.build_daily_poll_history(
        snapshot_df, run_capture_changes(spark, cdc_rows), "+08:00"
    )
    assert_rows_equal(
        history_df.select("name", "first_poll", "next_poll"),
        [("leaves", None, date(2024, 3, 2)), ("joins", date(2024, 3, 1), None)],
    )


def test_routing_deletes_compacted_segments_and_validates_unchanged_rules_once(
    warehouse, monkeypatch
):
    wh = warehouse()
    calls = []
    validate = routing.judge_dimension_rules
    monkeypatch.setattr(
        dimension_store, "KeyedTable", partial(KeyedTable, max_segments=2)
    )
    monkeypatch.setattr(
        routing,
        "judge_dimension_rules",
        lambda rules: calls.append(rules) or validate(rules),
    )
    append_input_segment(
        wh.input_dir, rule_changes=[rule(0, "t insert", "hbase", "dim_t", "id")]
    )
    job = route_database(wh)
    for seq in range(1, 5):
        append_input_segment(
            wh.input_dir, db_changes=[change(seq, "t", "c", {"id": seq})]
        )
        job.catch_up()
    assert wh.dimension_store().table("dim_t").count() == 4
    assert len((wh.folder("dimensions") / "rows").names()) == 4 and len(calls) == 1


def test_drift_report_lists_missing_rows_extra_rows_and_stale_values(warehouse):
    wh = warehouse()
    cdc_rows = [
        change(1, "t", "c", {"id": 1, "code": "before the rule"}),
        change(3, "t", "c", {"id": 2, "code": "deleted"}),
        change(4, "t", "d", None, {"id": 2}),
        change(5, "t", "c", {"id": 3, "code": "updated", "a": "", "b": "same"}),
        change(6, "t", "u", {"id": 3, "code": "updated", "b": "same", "unlisted": 1}),
        change(7, "t", "c", {"id": 4}),
    ]
    rules = [rule(2, "t insert", "hbase", "dim_t", "code,a,b", sink_pk="code")]
    assert_rows_equal(
        dimension_drift_report(
            wh.spark,
            append_input_segment(
                wh.input_dir, db_changes=cdc_rows * 2, rule_changes=rules
            ),
        ),
        [
            ("dim_t", "before the rule", None, "missing_row", None, None),
            ("dim_t", "deleted", None, "extra_row", None, None),
            ("dim_t", "updated", "a", "stale_value", "", None),
        ],
    )
