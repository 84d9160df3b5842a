import os.path
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCS_SCHEMA, create_docs_df, random_text
from tests.support import assert_rows_equal, frame
from tillflow.llm.repeats import longest_previous_factors, remove_repeats


def brute_force_remove_repeats(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    substrings = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    prefix_lengths = (
        [len(os.path.commonprefix([current, previous])) for previous in substrings[:n]]
        for n, current in enumerate(substrings)
    )
    actual = longest_previous_factors(text.encode(), np.arange(len(substrings)), depth)
    assert actual.tolist() == [max(lengths, default=0) for lengths in prefix_lengths]


@pytest.mark.parametrize("length, lane_size", [(100, 2048), (100, 3), (9, 2)])
def test_removal_matches_brute_force_regardless_of_hot_anchor_splitting(
    spark, length, lane_size
):
    rng = random.Random(1)
    passages = [random_text(seed, 60).replace("7", "é") for seed in range(5)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 200, "\0" * 150]
    for _ in range(60):
        excerpts = (
            rng.choice(passages)[rng.randrange(100) :][: rng.choice([40, 99, 100, 200])]
            for _ in range(3)
        )
        texts.append(f"{rng.random()}".join(excerpts))
    result_df = remove_repeats(
        create_docs_df(spark, texts + texts[-3:]).repartition(3), length, lane_size
    )
    assert sorted(result_df.collect()) == list(
        brute_force_remove_repeats(texts + texts[-3:], length)
    )


def test_finds_repeats_across_chunk_boundaries_in_long_text(spark):
    long_text = random_text(1, 30_000)
    texts = [
        long_text[65_400:65_650],
        long_text + long_text[130_900:131_200] + "=" * 70_000,
    ]
    assert sorted(remove_repeats(create_docs_df(spark, texts)).collect()) == list(
        brute_force_remove_repeats(texts, 100)
    )


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, other_text)]
    result_df = remove_repeats(
        frame(
            spark,
            f"{DOCS_SCHEMA}, kept int, anchor int",
            [(*row, 0, 0) for row in rows],
        )
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(kept)"),
        [*rows[:3], (2, ""), (2, other_text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(frame(spark, DOCS_SCHEMA, [])).isEmpty()
