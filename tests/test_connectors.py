from dataclasses import replace
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    change,
    make_click_event,
    append_input_segment,
    fact,
    frame,
    timestamp_at,
    line,
    page,
    local_time_string,
)
from tillflow import Settings, Warehouse, schemas
from tillflow.functions.documents import encode_json
from tillflow.operators.changes import capture_changes
from tillflow.plans.sales import product_keyword_stats
from tillflow.sinks.console import follow, preview
from tillflow.sinks.jdbc import write_stats
from tillflow.sources import kafka
from tillflow.sources.jdbc import read_jdbc
from tillflow.sources.polling import PolledTable
from tillflow.sources.series import read_csv_series, read_text_table
from tillflow.storage import Folder
from tillflow.warehouse import INPUTS


@pytest.fixture
def url(spark):
    """Return the JDBC URL of an embedded in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:db{uuid4().hex};create=true"


def test_read_jdbc_returns_same_rows_regardless_of_partitioning(spark, url):
    rows = [(None, "no key"), (-5, ""), (1, None), (10**15, " O'Neil 🎁 ")]
    frame(spark, "USER_ID bigint, LOGIN_NAME string", rows).write.jdbc(url, "USERS")
    for partition_options in ({}, {"split_by": "USER_ID", "partitions": 4}):
        users_df = read_jdbc(
            spark, url, "SELECT * FROM USERS", camel_case=True, **partition_options
        )
        assert users_df.columns == ["userId", "loginName"]
        assert_rows_equal(users_df, rows)
    assert read_jdbc(
        spark, url, "SELECT * FROM USERS WHERE 1 = 0", split_by="USER_ID"
    ).isEmpty()


def test_write_stats_maps_columns_by_position(spark, url):
    frame(spark, "SECOND_NAME int, FIRST_NAME int", []).write.jdbc(url, "STATS")
    stats_df = frame(
        spark,
        "FIRST_NAME int, ids array<int>, SECOND_NAME int",
        [(n, [n], -n) for n in range(7)],
    )
    with pytest.raises(ValueError, match="2 columns"):
        write_stats(stats_df, url, "STATS")
    write_stats(stats_df.coalesce(1), url, "STATS", transient={"ids"}, batch_size=5)
    assert_rows_equal(
        read_jdbc(spark, url, "SELECT * FROM STATS"), [(n, -n) for n in range(7)]
    )


def test_jobs_read_dimensions_and_write_stats_over_jdbc(spark, url, warehouse):
    frame(spark, "SKU_NAME string, ID int", [("Lamp", 7)]).write.jdbc(url, "SKUS")
    frame(spark, schemas.KEYWORD_STATS, []).write.jdbc(url, "WORDS")
    wh = replace(
        warehouse(),
        locations={"sku_info": f"{url}#SKUS", "product_keyword_stats": f"{url}#WORDS"},
    )
    append_input_segment(wh.input_dir, page_log=[make_click_event(1, 0, 7)])
    product_keyword_stats(wh)
    product_keyword_stats(wh)
    assert_rows_equal(
        wh.read("product_keyword_stats").select("keyword", "ct"), [("lamp", 1)]
    )


@pytest.mark.parametrize("types", [{}, {"createTableColumnTypes": "stt VARCHAR(19)"}])
def test_jdbc_append_is_idempotent_after_partial_write(spark, url, warehouse, types):
    frame(spark, schemas.VISITOR_STATS, []).write.options(**types).jdbc(url, "VISITORS")
    table = replace(warehouse(), locations={"visitor_stats": f"{url}#VISITORS"}).topic(
        "visitor_stats"
    )
    rows = [
        {"stt": local_time_string(seconds), "ch": channel, "pv_ct": 1}
        for seconds in (0, 10)
        for channel in ("web", None)
    ]
    # Simulate a partial write where the first attempt failed after one task.
    assert table.append(frame(spark, schemas.VISITOR_STATS, rows[1:2]), "only")
    batch_df = frame(spark, schemas.VISITOR_STATS, rows)
    assert table.append(batch_df, "only") and not table.append(batch_df, "only")
    assert_rows_equal(table.read(), batch_df)


def test_keyless_jdbc_append_skips_replayed_batch_but_keeps_duplicate_rows(
    spark, url, warehouse
):
    frame(spark, schemas.ORDER_WIDE, []).write.jdbc(url, "WIDE")
    batch_df = frame(spark, schemas.ORDER_WIDE, [{"order_id": 1}] * 2)

    def reopen_table():
        return replace(warehouse(), locations={"order_wide": f"{url}#WIDE"}).topic(
            "order_wide"
        )

    assert [
        reopen_table().append(batch_df, segment)
        for segment in ("first", "first", "second")
    ] == [True, False, True]
    assert read_jdbc(spark, url, "SELECT * FROM WIDE").count() == 4


def test_read_text_table_skips_comments_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "# header\n#\n\n  S1   2024 2  1.50 \n   \nS2 2024 12 NA\n# late remark\nS3 x\n"
    )
    assert_rows_equal(
        read_text_table(spark, str(tmp_path)),
        [
            ("S1", 2024, 2, Decimal("1.50")),
            ("S2", 2024, 12, None),
            ("S3", None, None, None),
        ],
    )


def test_read_csv_series_treats_files_as_headerless(spark, tmp_path):
    (tmp_path / "a.csv").write_text("S1,2024,2,1.50\n")
    (tmp_path / "b.csv").write_text("S2,2024,12,\n")
    assert_rows_equal(
        read_csv_series(spark, str(tmp_path)),
        [("S1", 2024, 2, Decimal("1.50"), "2024/2"), ("S2", 2024, 12, None, "2024/12")],
    )


def test_polled_table_is_cached_for_interval_then_fully_refreshed(spark, tmp_path):
    snapshots = iter([spark.range(0, 2), spark.range(5, 6)])
    clock_times = iter([100, 109.9, 110])
    table = PolledTable(
        lambda: next(snapshots),
        Folder(spark, tmp_path),
        10_000,
        lambda: next(clock_times),
    )
    assert [sorted(row.id for row in table.current().collect()) for _ in range(3)] == [
        [0, 1],
        [0, 1],
        [5],
    ]
    assert len(list(tmp_path.iterdir())) == 1


def test_preview_includes_label(spark, capsys):
    preview(spark.range(41, 43), "pages")
    assert "|pages| 42|" in capsys.readouterr().out


def test_follow_prints_only_new_rows(warehouse, capsys):
    wh = warehouse()
    append_input_segment(wh.input_dir, app_log=[line(1, "earlier")])
    topic = wh.topic("app_log")
    query = follow(topic.stream(after=topic.end()), "lines")
    append_input_segment(wh.input_dir, app_log=[line(2, "fresh")])
    query.processAllAvailable()
    query.stop()
    stdout = capsys.readouterr().out
    assert "fresh" in stdout and "earlier" not in stdout


def simulate_kafka_read(messages_df, schema, offset=7):
    """Add the Kafka source's metadata columns and decode the messages as a consumer would."""
    kafka_columns = {
        "value": col("value").cast("binary"),
        "partition": lit(2),
        "offset": lit(offset).cast("bigint"),
    }
    if "headers" not in messages_df.columns:
        kafka_columns["headers"] = lit(None).cast(
            "array<struct<key: string, value: binary>>"
        )
    return kafka.decode_messages(
        messages_df.withColumns({**kafka_columns, "timestamp": lit(timestamp_at(5))}),
        schema,
    )


def kafka_round_trip(df, schema):
    return simulate_kafka_read(kafka.encode_messages(df, schema), schema)


def test_routed_messages_are_keyed_and_replayed_batch_is_deduplicated(spark):
    lines_df = frame(
        spark,
        "app_log",
        [line(3, {"id": 9}), line(4, {"common": {"mid": "m"}}), line(5, "no JSON")],
    )
    messages_df = kafka.encode_routed(
        lines_df.withColumn("sink", lit("orders")), "sink"
    )
    assert_rows_equal(
        messages_df.select("topic", "key"),
        [("orders", "9"), ("orders", "m"), ("orders", None)],
    )
    assert_rows_equal(
        kafka.encode_messages(lines_df, schemas.RAW_LINE),
        messages_df.select("key", "value"),
    )
    duplicated_df = simulate_kafka_read(messages_df, schemas.RAW_LINE).union(
        simulate_kafka_read(messages_df, schemas.RAW_LINE, offset=8)
    )
    assert_rows_equal(
        kafka.drop_replayed(duplicated_df).drop("ingest_time"),
        lines_df.drop("ingest_time"),
    )


def test_kafka_round_trip_preserves_records(spark):
    pages_df = frame(
        spark, "page_log", [page(1, 0.000123, displays=[{"item": "7", "pos_id": 1}])]
    )
    orders_df = frame(
        spark, "order_info", [fact(1, 0, total_amount="99999999999999.99")]
    )
    envelopes_df = capture_changes(
        frame(spark, "db_changes", [change(1, "t", "c", {"id": 1, "n": "1"})]),
        Settings(),
    )
    for df, schema in (
        (pages_df, INPUTS["page_log"]),
        (orders_df, INPUTS["order_info"]),
        (envelopes_df, schemas.ENVELOPE),
    ):
        assert_rows_equal(
            kafka_round_trip(df, schema).select(encode_json("*")),
            df.select(encode_json("*")),
        )


def test_raw_lines_preserve_payload_and_derive_seq_from_kafka_offset_and_partition(
    spark,
):
    lines_df = kafka_round_trip(
        frame(spark, "app_log", [line(1, " no JSON\n")]), schemas.RAW_LINE
    )
    assert_rows_equal(
        lines_df,
        frame(spark, "app_log", [line(7 * 65536 + 2, " no JSON\n", seconds=5)]),
    )


def test_kafka_uri_resolves_to_kafka_topic(spark, tmp_path):
    wh = Warehouse(
        spark,
        str(tmp_path),
        str(tmp_path),
        locations={"app_log": "kafka://a:1,b:2/lines"},
    )
    assert (wh.topic("app_log").servers, wh.topic("app_log").name) == (
        "a:1,b:2",
        "lines",
    )
