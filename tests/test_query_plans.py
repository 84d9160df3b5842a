"""Tests for physical plan properties that matter at scale."""

import re

import pytest

from tests.support import assert_rows_equal, data_dir, frame
from tillflow.operators import orders, visitor_stats
from tillflow.operators.keyword_stats import extract_search_keywords
from tillflow.operators.logs import parse_log, split_log
from tillflow.operators.rows import prepare_for_skew_join
from tillflow.operators.segmentation import segment
from tillflow.plans import sales
from tillflow.queries.shared import open_warehouse
from tillflow.session import overridden

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "collect_set",
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def house(spark):
    return open_warehouse(spark, data_dir("sf0.001"))


def test_order_wide_does_not_force_broadcast_of_growing_tables(house, plan_of):
    with overridden(house.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            orders.order_wide(
                sales.load_sold_lines(house), house.dimension, house.settings
            )
        )
    assert "Broadcast" not in plan


def test_aqe_splits_skewed_partition_when_joining_back_aggregate(spark, plan_of):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "hash(id) AS value"
    )
    with overridden(spark, spark_conf):
        joined_df = skewed_df.join(
            prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 20_000
        assert "skew=true" in plan_of(joined_df)


def test_visitor_stats_prune_unused_columns(house, plan_of):
    measures_df = visitor_stats.build_page_log_measures(
        house.read("page_log"), house.settings
    )
    plan = plan_of(visitor_stats.aggregate_visitors(measures_df, house.settings))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert scanned_columns == {
        "seq",
        "mid",
        "ts",
        "last_page_id",
        "during_time",
        "vc",
        "ch",
        "ar",
        "is_new",
    }
    assert re.search(r"row_number\(\), 1, Partial", plan)


def test_filters_are_pushed_down_to_scan(house, plan_of):
    assert "EqualTo(page_id,good_list)" in plan_of(
        extract_search_keywords(house.read("page_log"))
    )
    assert "EqualTo(kind,refund)" in plan_of(house.actions("refund").read())


def test_filtered_log_is_parsed_once(house, plan_of):
    _, pages_df = split_log(parse_log(house.read("app_log")))
    assert plan_of(pages_df.select("mid", "ts", "page_id")).count("from_json(") == 1


def test_segment_does_not_shuffle_full_text_per_character_offset(spark, plan_of):
    # The input text is synthetic.
    texts_df = frame(spark, "text string", [("山水" * 1000,)])
    vocabulary_df = frame(spark, "word string", zip(["山水", "水山"]))
    words_df = segment(texts_df, "text", vocabulary_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(words_df, [("山水",)] * 1000)
    size_units = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=[\d.]+ (\w+)",
        plan_of(words_df),
    )
    assert size_units and set(size_units) <= {"B", "KiB"}
