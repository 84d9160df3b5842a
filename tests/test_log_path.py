"""Tests for log cleaning, unique visits, bounces and visitor statistics. The malformed lines are synthetic."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_rows_equal,
    database,
    append_input_segment,
    epoch_ms,
    frame,
    timestamp_at,
    line,
    page,
    local_time_string,
)
from tillflow.functions.pages import is_entry
from tillflow.operators import logs, visits
from tillflow.plans import rebuilds, traffic
from tillflow.queries.logs import log_topic_messages
from tillflow.queries.shared import build_sql_statement

DAY_SECONDS = 86_400


def log_line(seq, seconds, mid="m1", is_new="1", **fields):
    common = {"mid": mid, "ar": "a1", "ch": "web", "vc": "v1", "is_new": is_new}
    return line(seq, {"common": common, "ts": epoch_ms(seconds), **fields})


DISPLAYS = [
    {"item": 7, "item_type": "sku_id", "colour": "red"},
    {"item": "2", "item_type": "activity_id"},
]
SESSION = [
    log_line(1, 0, start={"entry": "notice", "loading_time": 900}),
    log_line(
        2,
        1,
        page={"page_id": "home", "during_time": 2000},
        displays=DISPLAYS,
        err={"code": 5},
    ),
    log_line(
        3,
        3,
        page={"page_id": "good_detail", "last_page_id": "home", "during_time": "5000"},
    ),
    log_line(
        4,
        4,
        mid="m2",
        is_new="0",
        page={"page_id": "home", "last_page_id": "", "during_time": 1000},
    ),
    line(5, "{bad"),
]


def test_log_pipeline_writes_every_layer_idempotently(warehouse):
    wh = warehouse()
    append_input_segment(wh.input_dir, app_log=SESSION)
    traffic.clean_logs(wh)
    rebuilds.raw_log_to_visitor_stats(wh)
    rebuilds.raw_log_to_visitor_stats(wh)

    assert_rows_equal(
        wh.read("dirty_log").select("payload", "verdict"), [("{bad", "not_object")]
    )
    assert_rows_equal(
        wh.read("start_log").select("seq", "is_new", "loading_time"), [(1, "1", 900)]
    )
    home_payload = json.loads(
        wh.read("clean_page_log").filter("seq = 2").first().payload
    )
    assert home_payload["common"]["is_new"] == "0" and home_payload["err"] == {
        "code": 5
    }
    displays = wh.read("display_log").orderBy("pos").collect()
    assert [(d.pos, d.page_id, d.item, json.loads(d.payload)) for d in displays] == [
        (1, "home", "7", DISPLAYS[0]),
        (2, "home", "2", DISPLAYS[1]),
    ]
    assert_rows_equal(wh.read("bounces").select("seq"), [(4,)])
    assert_rows_equal(
        wh.read("visitor_stats"),
        [
            (
                local_time_string(0),
                local_time_string(10),
                "v1",
                "web",
                "a1",
                "0",
                2,
                3,
                2,
                1,
                8000,
                epoch_ms(1),
            )
        ],
    )


def test_parse_log_assigns_first_matching_verdict(spark):
    base_event = {"common": {"mid": "m"}, "ts": "12"}
    cases = [
        ("[]", "not_object"),
        ({"common": "m", "ts": "x"}, "no_mid"),
        ({**base_event, "ts": 1.5}, "bad_ts"),
        ({**base_event, "start": {}, "page": {}}, "start"),
        ({**base_event, "start": "", "page": {}}, "page"),
        ({**base_event, "start": None, "page": "home"}, "no_page"),
    ]
    parsed_df = logs.parse_log(
        frame(
            spark,
            "app_log",
            [line(seq, payload) for seq, (payload, _) in enumerate(cases)],
        )
    )
    assert_rows_equal(
        parsed_df.select("seq", "verdict"),
        [(seq, verdict) for seq, (_, verdict) in enumerate(cases)],
    )


def test_repair_new_flag_keeps_only_first_valid_new_flag(spark):
    lines = [log_line(0, 0, ts="soon")]
    lines += [
        log_line(seq, -seq, is_new=flag)
        for seq, flag in enumerate(["0", "1", "1", None, "1"], 1)
    ]
    parsed_df = logs.parse_log(frame(spark, "app_log", lines))
    repaired_df = logs.repair_new_flag(
        logs.split_dirty(parsed_df)[0], logs.get_first_new_flags(parsed_df)
    )
    assert_rows_equal(
        repaired_df.select("seq", "is_new"), enumerate(["0", "1", "0", None, "0"], 1)
    )


def test_first_day_repair_keeps_new_flag_throughout_first_day(spark):
    lines = [
        log_line(1, 5),
        log_line(2, DAY_SECONDS - 1),
        log_line(3, DAY_SECONDS),
        log_line(4, -1),
    ]
    lines += [log_line(5, 5, "old", "0"), log_line(6, 6, "old"), log_line(7, -1, "old")]
    repaired_df = logs.repair_new_flag_by_first_day(
        logs.parse_log(frame(spark, "app_log", lines)), "+08:00"
    )
    assert_rows_equal(repaired_df.select("seq", "is_new"), enumerate("1100001", 1))


def test_unique_visits_keep_first_arriving_entry_per_day(spark):
    rows = [
        page(1, 5),
        page(2, DAY_SECONDS - 1, entry=True),
        page(3, 9, entry=True),
        page(4, DAY_SECONDS, last_page_id=""),
    ]
    rows += [page(5, 1, "other", last_page_id=" ")]
    visits_df = visits.get_daily_unique_visits(frame(spark, "page_log", rows), "+08:00")
    assert_rows_equal(
        visits_df.select("seq", "dt"), [(2, "2024-03-01"), (4, "2024-03-02")]
    )


def test_detect_bounces_at_timeout_boundaries(spark):
    rows = [page(1, 0, "alone", True)]
    rows += [page(2, 0, "just in time", True), page(3, 9.999, "just in time")]
    rows += [page(4, 0, "too slow", True), page(5, 10, "too slow")]
    rows += [
        page(8, 0, "restless", True),
        page(7, 3, "restless", True),
        page(6, 6, "restless", True),
    ]
    rows += [page(9, 0, "tied"), page(10, 0, "tied", True)]
    bounces_df = visits.detect_bounces(frame(spark, "page_log", rows), 10_000)
    expected = {
        1: "timeout",
        4: "timeout",
        8: "matched",
        7: "matched",
        6: "timeout",
        10: "timeout",
    }
    assert_rows_equal(bounces_df.select("seq", "outcome"), expected.items())


def test_consecutive_matches_finds_all_runs_in_long_sequence(spark):
    count, seq = 9000, col("id")
    previous_page = when(seq % 10 == 0, "home").alias("last_page_id")
    pages_df = spark.range(count).select(
        lit("bot").alias("mid"),
        seq.alias("seq"),
        (seq * 2500).alias("ts"),
        previous_page,
    )
    matches_df = visits.consecutive_matches(
        pages_df, ["mid"], is_entry(), (1, 4, 5), 10_000
    )
    expected = [
        (length, first, first + length - 1)
        for length in (1, 4)
        for first in range(count - length + 1)
        if all(index % 10 for index in range(first, first + length))
    ]
    assert_rows_equal(
        matches_df.select("run_length", "first_seq", "last_seq"), expected
    )


def test_deduplicates_on_all_columns_except_ingestion_metadata(warehouse):
    wh = warehouse()
    rows = [
        page(2, 0),
        page(1, 0, ingest_time=timestamp_at(9)),
        page(3, 0, displays=[]),
        page(4, 0, ch=""),
        page(5, DAY_SECONDS),
    ]
    append_input_segment(wh.input_dir, page_log=rows)
    traffic.drop_resent_pages(wh)
    assert_rows_equal(
        wh.read("distinct_pages").select("seq", "copy_ct"),
        [(1, 2), (3, 1), (4, 1), (5, 1)],
    )
    assert wh.folder("distinct_pages").names() == ["2024-03-01", "2024-03-02"]


def test_incremental_load_rewrites_only_affected_partitions(warehouse, tmp_path):
    wh = warehouse()
    late = {"ingest_time": timestamp_at(2 * DAY_SECONDS)}
    append_input_segment(
        wh.input_dir,
        page_log=[
            page(1, 0, entry=True),
            page(2, DAY_SECONDS),
            page(3, 1, **late),
            page(4, 2, "b", **late),
        ],
    )
    traffic.load_traffic_day(wh, date(2024, 3, 2))
    traffic.load_traffic_day(wh, date(2024, 3, 1))
    files_before = set(tmp_path.glob("output/**/*.parquet"))

    traffic.restate_daily_traffic(wh)
    traffic.load_traffic_day(wh, date(2024, 3, 3))
    assert {
        path.parent.name
        for path in set(tmp_path.glob("output/**/*.parquet")) - files_before
    } == {"dt=2024-03-01"}
    assert_rows_equal(
        traffic.daily_traffic(wh)
        .read()
        .select("dt", "ch", "pv_ct", "sv_ct", "member_ct", "load_ct", "last_load_dt"),
        [
            ("2024-03-01", None, 3, 1, 2, 2, "2024-03-03"),
            ("2024-03-02", None, 1, 0, 1, 1, "2024-03-02"),
        ],
    )


def test_rejects_output_reuse_when_inputs_layering_or_settings_differ(
    warehouse, tmp_path
):
    wh = warehouse()
    traffic.unique_visits(wh)
    traffic.unique_visits(wh)
    variants = {
        "inputs": replace(wh, input_dir=str(tmp_path)),
        "locations": replace(wh, locations={"page_log": str(tmp_path)}),
        "settings": warehouse(time_zone="UTC"),
    }
    for changed_field, variant in variants.items():
        with pytest.raises(RuntimeError, match=f"with other {changed_field};"):
            traffic.unique_visits(variant)
    with pytest.raises(
        RuntimeError, match="unique_visits wrote to .* with other layering;"
    ):
        rebuilds.raw_log_to_visitor_stats(wh)
    assert wh.read("visitor_stats").isEmpty()


def test_messages_preserve_json_structure_and_unknown_fields(warehouse):
    wh = warehouse()
    extra = {"deep": [{"n": 12345678901234567, "x": 1.25, "t": "7"}]}
    raw_displays = [{"item": 7, "page_id": "own", "extra": extra}, "{}", None]
    lines = [
        log_line(1, 0, start={}, extra=extra),
        log_line(2, 1, page={"page_id": "home", "extra": extra}, displays=raw_displays),
        log_line(3, 2, page={"last_page_id": "home"}, displays=[{"page_id": "own"}]),
        log_line(4, 60, page={}),
        log_line(5, 61),
        line(6, "no JSON"),
    ]
    append_input_segment(wh.input_dir, app_log=lines)
    traffic.log_messages(wh)
    traffic.log_messages.__wrapped__(wh)

    def build_expected_payload(seq):
        body = json.loads(lines[seq - 1]["payload"])
        return body | {"common": body["common"] | {"is_new": "1" if seq == 1 else "0"}}

    topics = {
        "dwd_start_log": [1],
        "dwd_page_log": [2, 3, 4, 5],
        "dwm_unique_visit": [2],
        "dwm_user_jump_detail": [4],
    }
    expected = {
        (topic, seq, 0): build_expected_payload(seq)
        for topic, seqs in topics.items()
        for seq in seqs
    }
    displays = {(2, 1): raw_displays[0], (2, 2): {}, (2, 3): {}}
    expected |= {
        ("dwd_display_log", *key): body | {"page_id": "home"}
        for key, body in displays.items()
    }
    expected["dwd_display_log", 3, 1] = {"page_id": None}
    messages = wh.read("log_messages").collect()
    assert {
        (row.topic, row.seq, row.pos): json.loads(row.payload) for row in messages
    } == expected
    assert len(messages) == len(expected) and wh.read("dirty_log").count() == 1


def test_messages_match_cleaned_log_and_visitor_stats(spark, odd_dir):
    db = database(odd_dir)
    messages = log_topic_messages(spark, odd_dir).collect()
    lines = (
        db.sql(build_sql_statement("clean_logs"))
        .filter("log_kind <> 'dirty'")
        .fetchall()
    )
    expected = [(f"dwd_{kind}_log", seq, pos) for seq, pos, kind, *_ in lines]
    assert_rows_equal(
        [row[:3] for row in messages if row.topic.startswith("dwd")], expected
    )
    counts = Counter(row.topic for row in messages)
    totals = db.sql(
        f"SELECT sum(uv_ct), sum(uj_ct) FROM ({build_sql_statement('raw_log_to_visitor_stats')})"
    )
    assert [
        (counts["dwm_unique_visit"], counts["dwm_user_jump_detail"])
    ] == totals.fetchall()
    for row in messages:
        non_null_fields = (
            name for name, value in json.loads(row.body).items() if value is not None
        )
        assert row.field_names == ",".join(sorted(non_null_fields))
