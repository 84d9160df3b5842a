"""Running all ten streaming queries together matches the batch results, including across a restart."""

from dataclasses import replace
from decimal import Decimal

from tests.support import (
    assert_rows_equal,
    change,
    append_input_segment,
    epoch_ms,
    line,
    rule,
    local_time_string,
)
from tillflow.plans import rebuilds
from tillflow.queries.statistics import warehouse_live_run
from tillflow.streaming.live import Running, build_warehouse_stages

RULES = [
    rule(
        1, "order_info insert", "kafka", "dwd_order_info", "id,province_id,create_time"
    ),
    rule(
        2,
        "order_detail insert",
        "kafka",
        "dwd_order_detail",
        "id,order_id,sku_id,split_total_amount,create_time",
    ),
    rule(
        3, "payment_info insert", "kafka", "dwd_payment_info", "id,order_id,create_time"
    ),
    rule(4, "base_province update", "hbase", "dim_base_province", "id,name"),
]


def make_shopping_events(start):
    """Build raw log lines and CDC events for one bounce and one visit that ends in a paid order."""

    def make_view(offset, mid, **page):
        return line(
            start + offset,
            {
                "common": {"mid": mid, "is_new": "1"},
                "ts": epoch_ms(start + offset),
                "page": page,
            },
        )

    def make_insert(offset, table, **fields):
        return change(
            start + offset,
            table,
            "c",
            {"id": start, "create_time": local_time_string(start + offset), **fields},
        )

    product_page = {
        "page_id": "good_detail",
        "last_page_id": "home",
        "item": 7,
        "item_type": "sku_id",
    }
    return {
        "app_log": [
            make_view(0, "idler"),
            make_view(1, "buyer"),
            make_view(2, "buyer", **product_page),
        ],
        "db_changes": [
            make_insert(3, "cart_info", sku_id=7),
            make_insert(4, "order_info", province_id=1),
            make_insert(
                5, "order_detail", order_id=start, sku_id=7, split_total_amount="2.50"
            ),
            make_insert(30, "payment_info", order_id=start),
        ],
    }


def test_streaming_applies_rule_and_dimension_updates_and_matches_batch(
    warehouse, tmp_path
):
    wh = warehouse()
    append_input_segment(
        wh.input_dir,
        rule_changes=RULES,
        base_dims=[{"id": 1, "dim_table": "base_province", "dim_name": "Old"}],
    )
    append_input_segment(wh.input_dir, **make_shopping_events(100))
    with Running(build_warehouse_stages(wh), 200) as pipeline:
        assert len(wh.spark.streams.active) == 10
        pipeline.settle()

    append_input_segment(
        wh.input_dir,
        rule_changes=[
            rule(
                150, "cart_info insert", "kafka", "dwd_cart_info", "sku_id,create_time"
            )
        ],
        db_changes=[change(151, "base_province", "u", {"id": 1, "name": "New"})],
    )
    append_input_segment(wh.input_dir, **make_shopping_events(200))
    with Running(build_warehouse_stages(wh), 200) as pipeline:
        pipeline.drain()
    assert not wh.spark.streams.active and not any(
        job.late_rows() for job in pipeline.jobs
    )

    assert_rows_equal(
        wh.read("province_stats").select("stt", "province_name"),
        [(local_time_string(100), "Old"), (local_time_string(200), "New")],
    )
    batch_wh = replace(wh, output_dir=str(tmp_path / "rebuilt"))
    rebuilds.raw_log_to_visitor_stats(batch_wh)
    rebuilds.raw_to_product_stats(batch_wh)
    for table in ("visitor_stats", "product_stats"):
        assert_rows_equal(wh.read(table), batch_wh.read(table))
    assert wh.read("product_stats").groupBy().sum(
        "click_ct", "cart_ct", "payment_amount"
    ).first() == (2, 1, 5)


def test_input_replay_produces_daily_totals(warehouse):
    wh = warehouse()
    append_input_segment(wh.input_dir, rule_changes=RULES, **make_shopping_events(100))
    append_input_segment(wh.input_dir, **make_shopping_events(86_500))
    totals = (2, 3, 2, 1, 0, 1, 0, 1, Decimal("2.50"), Decimal("2.50"), 0)
    assert_rows_equal(
        warehouse_live_run(wh.spark, wh.input_dir),
        [("2024-03-01", *totals), ("2024-03-02", *totals)],
    )
