"""Tests for the order and payment wide tables and their downstream aggregations."""

import json
from decimal import Decimal

from tests.support import (
    assert_rows_equal,
    make_click_event,
    append_input_segment,
    epoch_ms,
    fact,
    frame,
    timestamp_at,
    page,
    local_time_string,
)
from tillflow.operators.enrichment import apply_dimension_updates
from tillflow.operators.orders import backfill_latest_lines
from tillflow.plans import sales, traffic


def test_order_lines_join_within_five_seconds_and_use_order_time(warehouse):
    wh = warehouse()
    lines = [fact(seconds, seconds, order_id=1) for seconds in (94, 95, 105, 106)]
    lines += [fact(1, 100, order_id=None), fact(2, 100, order_id=1, create_time="")]
    append_input_segment(wh.input_dir, order_info=[fact(1, 100)], order_detail=lines)
    assert_rows_equal(
        sales.load_sold_lines(wh).select("detail_id", "create_time"),
        [(95, local_time_string(100)), (105, local_time_string(100))],
    )
    assert_rows_equal(
        sales.load_sold_lines(warehouse(line_early_ms=0, line_late_ms=6000)).select(
            "detail_id"
        ),
        [(105,), (106,)],
    )


def test_unmatched_lookup_keeps_row_and_json_output_omits_nulls(warehouse, tmp_path):
    wh = warehouse()
    append_input_segment(
        wh.input_dir,
        order_info=[fact(1, 0, user_id=5, province_id=3)],
        order_detail=[
            fact(sku, 0, order_id=1, sku_id=sku, sku_name="as sold")
            for sku in (1, 2, 3)
        ],
        user_info=[{"id": 5, "gender": "F", "birthday": "2000-01-01"}],
        sku_info=[{"id": 1, "sku_name": "listed", "tm_id": 3}, {"id": 2}],
        base_dims=[{"id": 3, "dim_table": "base_trademark", "dim_name": "Acme"}],
    )
    sales.order_wide(wh)
    assert_rows_equal(
        wh.read("order_wide").select(
            "sku_name", "tm_name", "province_name", "user_age"
        ),
        [
            ("listed", "Acme", None, 24),
            (None, None, None, 24),
            ("as sold", None, None, 24),
        ],
    )
    files = tmp_path.glob("output/order_wide/*/*.json")
    records = [
        json.loads(text) for path in files for text in path.read_text().splitlines()
    ]
    assert len(records) == 3 and all(None not in record.values() for record in records)


def test_payments_join_within_deadline_and_use_payment_user_id(warehouse):
    wh = warehouse()
    payments = [
        fact(seconds, seconds, order_id=1, total_amount="29")
        for seconds in (994, 995, 1900, 1901)
    ]
    payments += [
        fact(seq, 0, order_id=1, create_time="", ingest_time=timestamp_at(seconds))
        for seq, seconds in ((1, 1900), (2, 1900.5))
    ]
    append_input_segment(
        wh.input_dir,
        order_info=[fact(1, 1000, user_id=5, total_amount="30")],
        order_detail=[fact(1, 1000, order_id=1)],
        payment_info=payments,
    )
    sales.payment_wide(wh)
    assert_rows_equal(
        wh.read("payment_wide").select("payment_id", "user_id", "total_amount"),
        [(995, None, 29), (1900, None, 29), (1, None, None)],
    )


def test_windows_count_distinct_orders_and_sum_amounts_exactly(warehouse):
    wh = warehouse()
    lines = [(1, 0, "10.25"), (1, 0, "5.25"), (2, 9, "1.00"), (3, 10, None)]
    append_input_segment(
        wh.input_dir,
        order_info=[fact(1, 0), fact(2, 9), fact(3, 10)],
        order_detail=[
            fact(seq, seconds, order_id=order, sku_id=7, split_total_amount=amount)
            for seq, (order, seconds, amount) in enumerate(lines)
        ],
        payment_info=[fact(1, 12, order_id=1), fact(2, 13, order_id=1)],
        page_log=[
            make_click_event(
                1,
                25,
                7,
                displays=[
                    {"item": "7", "item_type": item_type}
                    for item_type in ("sku_id", "activity_id")
                ],
            )
        ],
        product_actions=[
            fact(1, 21, kind="refund", sku_id=7, refund_amount="2"),
            fact(1, 22, kind="comment", sku_id=7, appraise="1201"),
            fact(1, 23, kind="cart", sku_id=7, sku_num=9),
        ],
    )
    sales.province_stats(wh)
    sales.product_stats(wh)

    assert_rows_equal(
        wh.read("province_stats").select(
            "stt", "province_id", "order_amount", "order_count"
        ),
        [
            (local_time_string(0), None, Decimal("16.50"), 2),
            (local_time_string(10), None, 0, 1),
        ],
    )
    assert wh.spark.sql("SELECT count(*) FROM order_wide").first()[0] == 4
    windows = (
        wh.read("product_stats").orderBy("stt").drop("stt", "edt", "sku_id").collect()
    )
    assert [
        {name: value for name, value in row.asDict().items() if value}
        for row in windows
    ] == [
        {"order_amount": Decimal("16.50"), "order_ct": 2, "ts": epoch_ms(0)},
        {"order_ct": 1, "payment_amount": 31, "paid_order_ct": 1, "ts": epoch_ms(10)},
        {"display_ct": 1, "click_ct": 1, "cart_ct": 1, "refund_amount": 2}
        | {"comment_ct": 1, "good_comment_ct": 1, "ts": epoch_ms(21)},
    ]


def test_keyword_stats_count_every_occurrence(warehouse):
    wh = warehouse(window_ms=60_000)
    search = {"page_id": "good_list", "item_type": "keyword"}
    rows = [
        page(1, 30, item="Red red-lamp", **search),
        page(2, 5, item="RED", **search),
        page(3, 5, **search),
    ]
    append_input_segment(
        wh.input_dir,
        page_log=[*rows, make_click_event(4, 61, 7)],
        sku_info=[{"id": 7, "sku_name": "Lamp, lamp"}],
    )
    traffic.keyword_stats(wh)
    sales.product_keyword_stats(wh)
    columns = ("keyword", "ct", "source", "ts")
    assert_rows_equal(
        wh.read("keyword_stats").select(*columns),
        [("red", 3, "SEARCH", epoch_ms(5)), ("lamp", 1, "SEARCH", epoch_ms(30))],
    )
    assert_rows_equal(
        wh.read("product_keyword_stats").select(*columns),
        [("lamp", 2, "CLICK", epoch_ms(60))],
    )


def test_latest_record_is_backfilled_from_earliest_version_only(warehouse):
    wh = warehouse()
    versions = [
        {"user_id": 5, "province_id": 1, "order_status": "1001"},
        {"total_amount": "9"},
        {"order_status": ""},
    ]
    append_input_segment(
        wh.input_dir,
        order_info=[
            fact(seq, 0, id=1, **fields) for seq, fields in enumerate(versions)
        ],
        order_detail=[
            fact(1, 0, order_id=1, sku_num=2, split_total_amount="4"),
            fact(2, 0, id=1, order_id=1),
        ],
    )
    backfilled_df = backfill_latest_lines(sales.load_sold_lines(wh))
    assert_rows_equal(
        backfilled_df.select(
            "user_id",
            "province_id",
            "order_status",
            "total_amount",
            "sku_num",
            "split_total_amount",
        ),
        [(5, None, "", None, 2, None)],
    )


def test_string_dimension_updates_are_cast_and_upserted_into_seed(spark):
    seed_df = frame(
        spark, "id bigint, name string, tm_id bigint", [(1, "old", 4), (2, "kept", 5)]
    )
    updates_df = frame(
        spark,
        "id string, name string, tm_id string",
        [("1", None, "x"), ("3", "new", "6"), ("?", "", "")],
    )
    assert_rows_equal(
        apply_dimension_updates(seed_df, updates_df),
        [(1, "old", None), (2, "kept", 5), (3, "new", 6)],
    )
