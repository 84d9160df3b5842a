"""Edge case tests for the reports."""

from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    change,
    make_click_event,
    epoch_ms,
    fact,
    frame,
    page,
)
from tillflow import Settings
from tillflow.operators.changes import capture_changes
from tillflow.reports import buyers, quality, sales, traffic

DAY_SECONDS = 86_400
TIME_ZONE = "+08:00"


def test_burst_window_counts_ties_spans_midnight_and_excludes_lower_bound(spark):
    times = [-60, -59.999, -1, 0, 0, 500]
    pages_df = frame(
        spark,
        "page_log",
        [
            *(page(seq, seconds) for seq, seconds in enumerate(times)),
            page(9, 0, "calm"),
        ],
    )
    assert_rows_equal(
        traffic.detect_crawler_devices(pages_df, TIME_ZONE, min_burst=4),
        [("phone", "2024-03-01", 4, epoch_ms(0), 3, 0, 0.75)],
    )


def test_funnel_requires_ordered_steps_within_one_visit(spark):
    visits = [
        ["cart", "good_detail", "trade", "cart", "home", "payment"],
        ["trade", "payment"],
    ]
    visits += [["good_detail", "cart", "cart", "trade", "payment"]]
    steps = [
        (name, position == 0 and visit_index > 0)
        for visit_index, visit in enumerate(visits)
        for position, name in enumerate(visit)
    ]
    pages_df = frame(
        spark,
        "page_log",
        [
            page(seq, 0, entry=entry, page_id=name)
            for seq, (name, entry) in enumerate(steps)
        ],
    )
    assert_rows_equal(
        traffic.compute_page_funnel(pages_df, TIME_ZONE),
        [("2024-03-01", None, 3, 2, 2, 1, 1)],
    )
    assert_rows_equal(
        traffic.build_visit_sessions(pages_df).select(
            "first_seq", "landing_page", "page_ct"
        ),
        [(0, "cart", 6), (6, "trade", 2), (8, "good_detail", 5)],
    )


def test_click_is_attributed_only_to_first_matching_impression(spark):
    item_types = ["activity_id", "sku_id", "sku_id"]
    impressions = [
        None,
        *(
            {"item": "7", "item_type": item_type, "pos_id": position}
            for position, item_type in enumerate(item_types)
        ),
    ]
    rows = [
        page(1, 0, displays=impressions),
        make_click_event(2, 1, 7),
        page(3, 2, displays=impressions),
        make_click_event(4, 3, 7, entry=True),
    ]
    rates_df = traffic.compute_click_through_rates(frame(spark, "page_log", rows))
    assert_rows_equal(
        rates_df.select("pos_id", "display_ct", "click_ct"), [(1, 2, 1), (2, 2, 0)]
    )


def test_row_can_be_behind_watermark_while_window_is_open(spark):
    pages_df = frame(
        spark,
        "page_log",
        [page(seq, seconds) for seq, seconds in enumerate([11, 10, 9.999, 12.5, 11.4])],
    )
    report_df = quality.late_rows(
        {"pages": pages_df}, {"pages": [1000, 3000]}, Settings()
    )
    assert_rows_equal(
        report_df.drop("table_name", "dt"),
        [(1000, 5, 2, 1, 1100), (3000, 5, 0, 0, 1100)],
    )


def test_unmatched_order_lines_report_first_applicable_reason(spark):
    orders = [fact(1, 0), fact(2, 100, id=1), fact(3, 0, create_time="")]
    lines = [fact(1, 105, order_id=1), fact(2, 93, order_id=1), fact(3, 0, order_id=3)]
    lines += [
        fact(4, 0, order_id=3, create_time=None),
        fact(5, 0, order_id=9, create_time=None),
        fact(6, 0),
    ]
    unmatched_df = quality.find_unmatched_order_lines(
        frame(spark, "order_info", orders),
        frame(spark, "order_detail", lines),
        Settings(),
    )
    assert_rows_equal(
        unmatched_df.select("seq", "reason", "gap_seconds"),
        [
            (2, "out_of_range", 7),
            (3, "bad_order_time", None),
            (4, "bad_line_time", None),
        ]
        + [(5, "no_order", None), (6, "no_order", None)],
    )


def test_gap_detection_ignores_field_order_and_nulls(spark):
    feed = [
        change(1, "t", "u", {"id": 1, "a": 2, "b": None}, {"id": 1}),
        change(2, "t", "u", {"id": 1, "a": "x|b=y"}, {"a": "2", "id": 1}),
        change(3, "t", "d", None, {"id": 1, "a": "x", "b": "y"}),
        change(4, "t", "u", {"id": 1}, {"id": 1}),
        change(5, "t", "c", {"id": 1}),
    ]
    gaps_df = quality.detect_change_feed_gaps(
        capture_changes(frame(spark, "db_changes", feed), Settings())
    )
    assert_rows_equal(
        gaps_df.select("seq", "problem"),
        [(3, "before_mismatch"), (4, "change_after_delete"), (5, "insert_of_live_row")],
    )


def test_order_is_attributed_to_latest_entry_within_one_day(spark):
    entries = [
        page(1, 0, entry=True, uid="5"),
        page(2, 0, "tablet", True, uid="5"),
        page(3, 1, entry=True, uid="05"),
    ]
    orders = [
        fact(seq, seconds, user_id=5)
        for seq, seconds in enumerate([-1, 0, DAY_SECONDS, DAY_SECONDS + 1])
    ]
    attributed_df = sales.attribute_orders_to_channels(
        frame(spark, "order_info", orders), frame(spark, "page_log", entries), TIME_ZONE
    )
    assert_rows_equal(
        attributed_df.select("order_id", "mid"),
        enumerate([None, "tablet", "tablet", None]),
    )


def test_buyers_with_equal_values_get_equal_scores(spark):
    amounts = [Decimal(value) for value in (-1, 5, 5, 5, 9)]
    profiles_df = frame(
        spark, "user_id int, order_amount decimal(26, 2)", enumerate(amounts)
    )
    scores_df = buyers.compute_rfm_scores(
        profiles_df.withColumns({"recency_days": col("user_id"), "order_ct": lit(1)})
    )
    assert_rows_equal(
        scores_df.select("recency_score", "frequency_score", "spending_score"),
        [(5, 1, 1), (4, 1, 2), (3, 1, 2), (2, 1, 2), (1, 1, 5)],
    )
