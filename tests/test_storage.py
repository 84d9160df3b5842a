"""Writes to topics and tables are atomic and idempotent."""

import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_rows_equal, data_dir, frame
from tillflow.schemas import BOOLEAN, LONG, TEXT, build_schema
from tillflow.sinks.dimension_store import DimensionStore, TableMetadata
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sources.topics import FileTopic, FileTopicFamily
from tillflow.storage import Folder, Scratch, materialize, create_scratch_folder

ROW_SCHEMA = build_schema(key=TEXT, seq=LONG, is_deleted=BOOLEAN)


def inject_failure(df):
    return df.withColumn(
        "seq", when(col("seq") < 9, col("seq")).otherwise(raise_error("stopped"))
    )


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(1))
    with Scratch() as scratch:
        files = scratch.table(spark.range(3)).inputFiles()
        scratch.free(external_df)
    assert (
        files
        and not any(Folder(spark, file).exists() for file in files)
        and external_df.count() == 1
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_segment_append_is_atomic_and_idempotent(spark, tmp_path, file_format):
    topic = FileTopic(Folder(spark, tmp_path), ROW_SCHEMA, file_format)
    df = frame(spark, ROW_SCHEMA, [("line\nbreak", 1, None), ("", 9, True)])
    with pytest.raises(PySparkException, match="stopped"):
        topic.append(inject_failure(df.repartition(2)), "only")
    assert topic.read().isEmpty()
    assert topic.append(df, "only") and not topic.append(df, "only")
    assert_rows_equal(topic.read(), df)


def test_streaming_plain_table_from_end_skips_existing_rows(spark, tmp_path):
    topic = FileTopic(
        Folder(spark, f"{data_dir('sf0.001')}/app_log.parquet"), build_schema(seq=LONG)
    )
    writer = (
        topic.stream(after=topic.end())
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(tmp_path)).start()
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 0


def test_topic_family_completes_partially_published_segment(spark, tmp_path):
    family = FileTopicFamily(Folder(spark, tmp_path), ROW_SCHEMA, "key")
    df = frame(spark, ROW_SCHEMA, [("a", 1, False), ("b", 2, False)])
    family.member("a").append(df.filter("key = 'a'"), "first")
    family.append(df, "first")
    assert_rows_equal(family.read(), df)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def test_keyed_table_matches_reference_across_compactions_and_restarts(spark, tmp_path):
    rng = random.Random(1)
    changes = [
        (rng.choice(["a", "b", "c", "d", None]), seq, rng.random() < 0.3)
        for seq in range(27)
    ]
    rng.shuffle(changes)
    for batch_id in range(9):
        if batch_id in (0, 2):
            table = KeyedTable(
                Folder(spark, tmp_path), ROW_SCHEMA, ["key"], max_segments=3
            )
        table.merge(
            frame(spark, ROW_SCHEMA, changes[3 * batch_id : 3 * batch_id + 3]), batch_id
        )
        table.merge(
            frame(spark, ROW_SCHEMA, [("replayed", 99, False)]),
            rng.randint(0, batch_id),
        )
        latest = {
            key: (seq, is_deleted)
            for key, seq, is_deleted in sorted(
                changes[: 3 * batch_id + 3], key=lambda c: c[1]
            )
        }
        assert_rows_equal(
            table.read(),
            [(key, seq) for key, (seq, is_deleted) in latest.items() if not is_deleted],
        )

    keys_df = frame(spark, "key string", [(None,), ("a",)])
    assert_rows_equal(
        table.read(matching=keys_df), table.read().filter("key IS NULL OR key = 'a'")
    )
    # The second writer deleted its own compacted segments but left the first writer's in place.
    single_batch_ids = {
        int(name[-12:]) for name in table.folder.names() if name[-25:-13] == name[-12:]
    }
    assert {0, 1} <= single_batch_ids and 2 not in single_batch_ids


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    df = frame(spark, ROW_SCHEMA, [(key, 1, False) for key in "abcdefg"])
    KeyedTable(Folder(spark, tmp_path), ROW_SCHEMA, ["key"], buckets=4).merge(df)
    keys_df = frame(spark, "key string", [("a",)])
    bucket_dir = f"bucket={keys_df.selectExpr('pmod(xxhash64(key), 4)').first()[0]}"
    for file in tmp_path.glob("*/*/*.parquet"):
        if file.parent.name != bucket_dir:
            file.write_text("made unreadable for the test")
    assert_rows_equal(
        KeyedTable(Folder(spark, tmp_path), ROW_SCHEMA, ["key"], buckets=7).read(
            matching=keys_df
        ),
        [("a", 1)],
    )


def test_partial_upserts_are_order_independent(spark, tmp_path):
    store = DimensionStore(Folder(spark, tmp_path))
    store.create(TableMetadata("dim_t", ["a", "code", "b"], key_column="code"))
    store.create(TableMetadata("dim_t", ["ignored"]))
    assert store.table("dim_t").dtypes == [
        ("a", "string"),
        ("code", "string"),
        ("b", "string"),
    ]
    assert store.table("dim_t").isEmpty()

    def make_changes(seq, **fields):
        return frame(
            spark,
            "seq bigint, code string, a string, b string",
            [{"seq": seq, "code": "k", **fields}],
        )

    for changes_df in (
        make_changes(3, a="", b=None),
        make_changes(1, a="x", b="y"),
        make_changes(2, b="z"),
        make_changes(1, a="x", b="y"),
    ):
        store.upsert_into("dim_t", changes_df)
    with pytest.raises(PySparkException, match="stopped"):
        store.upsert_into(
            "dim_t", inject_failure(make_changes(9, a="half").repartition(2))
        )
    assert_rows_equal(
        DimensionStore(Folder(spark, tmp_path)).table("dim_t"), [("", "k", "z")]
    )
