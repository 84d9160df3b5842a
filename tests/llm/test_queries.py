"""End-to-end tests for the named corpus queries and the pipeline."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import random_text
from tests.support import assert_rows_equal, data_dir, frame
from tillflow.llm import queries, statements
from tillflow.llm.__main__ import main

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def table(name):
    return pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["repeated passages", "archived pages", "near duplicates"],
)
def test_query_matches_reference_sql(spark, query, statement):
    connection = (
        duckdb.connect()
        .register("documents", table("documents"))
        .register("pages", table("pages"))
    )
    result_df = query(spark, data_dir("sf0.001"))
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_page_texts_match_article_element_content(spark):
    expected = []
    for page in table("pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir("sf0.001")), expected)


def test_document_shards_report_size_and_checksum_and_colocate_duplicates(spark):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in table("documents").to_pylist()
    }
    sharded_rows = queries.document_shards(spark, data_dir("sf0.001")).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in sharded_rows], expected)
    assert len({(texts[row.doc_id], row.shard) for row in sharded_rows}) == len(
        set(texts.values())
    )


def test_cli_writes_benchmark_contamination_flags(spark, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--input",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "flags"),
        ]
    )
    items = [" ".join(item.split()) for item in table("benchmark")["text"].to_pylist()]
    texts = {
        doc["doc_id"]: " ".join(doc["text"].split())
        for doc in table("documents").to_pylist()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "flags")).select("doc_id", "contaminated"),
        expected.items(),
    )


def write_inputs(spark, input_dir, documents, item_text):
    # The extra column names deliberately collide with the operators' internal columns.
    rows = [
        (doc_id, text, None, source, None, "mine", 0)
        for doc_id, text, source in documents
    ]
    frame(spark, f"{DOCUMENTS_SCHEMA}, score string, row int", rows).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    frame(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    frame(spark, "item_id bigint, text string", [(1, item_text)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    item_text = random_text(100, 20)
    rare_text = random_text(101, 100)
    common_rows = [
        (n, random_text(n, 100), "c" if n < 22 else None) for n in range(10, 29)
    ]
    # The insults are synthetic test data.
    rejected_rows = [
        (2, "you stupid idiot"),
        (3, f"{rare_text} more"),
        (4, f"it says {item_text}"),
        (5, None),
        (6, ""),
    ]
    documents = [
        (1, rare_text, "a"),
        (1, rare_text, "a"),
        *((*row, "a") for row in rejected_rows),
        *common_rows,
    ]
    result_df = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents, item_text)
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "score",
        "row",
        "shard",
        "slot",
    ]

    rows = result_df.collect()
    assert Counter(row.source for row in rows) == {"a": 3, "c": 11, None: 6}
    assert {row.doc_id for row in rows if row.source == "a"} == {1} and {
        row.score for row in rows
    } == {"mine"}
    assert {row.shard for row in rows} == set(range(8)) and len(
        {(row.shard, row.slot) for row in rows}
    ) == len(rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], None)).isEmpty()
