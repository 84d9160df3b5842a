import random
from collections import Counter

import pytest

from tests.llm.support import assert_native_plan, random_text
from tests.support import assert_rows_equal, frame
from tillflow.llm.mixing import (
    MixtureConfig,
    mix_sources,
    resample_documents,
    compute_source_targets,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_small_source_shortfall_is_redistributed_by_weight():
    assert compute_source_targets([100, 100, 200], [5, 2, 1], 1, 3) == [250, 100, 50]
    assert compute_source_targets([10, 100, 890], [5, 2, 1], 1, 3) == [30, 300, 670]
    assert compute_source_targets([10, 0, 30, 50], [1, 1, 1, 0], 9, 2) == [20, 0, 60, 0]


def test_mixture_meets_target_proportions_in_every_prefix(spark, capsys):
    rng = random.Random(1)
    sources = ["b"] * 90 + ["a"] * 30 + ["B"] * 5 + [None] * 40
    rows = [
        (n, random_text(n, rng.randint(1, 80)), source)
        for n, source in enumerate(sources)
    ]
    config = MixtureConfig(weights=(5, 2, 1), block_words=16)
    mixture = mix_sources(frame(spark, SOURCE_DOCS_SCHEMA, rows), config)
    segments = sorted(mixture.pieces.collect())
    usage = mixture.usage.collect()

    names = ["B", "a", "b", None]
    sizes = [
        sum(len(text.split()) for _, text, source in rows if source == name)
        for name in names
    ]
    targets = dict(zip(names, compute_source_targets(sizes, [5, 2, 1, 5], 1, 3)))
    assert targets["B"] == 3 * sizes[0]
    assert {(row.source, row.target) for row in usage} == {
        (name, float(target)) for name, target in targets.items()
    }

    words_by_doc = Counter()
    words_by_source = Counter()
    words_by_slot = Counter()
    for segment in segments:
        assert segment.offset == words_by_slot[segment.slot]
        for counts, key in (
            (words_by_doc, segment.doc_id),
            (words_by_source, segment.source),
            (words_by_slot, segment.slot),
        ):
            counts[key] += segment.stop - segment.start
        assert all(
            abs(
                words_by_source[name]
                - targets[name] * words_by_source.total() / sum(sizes)
            )
            < 4 * 16
            for name in names
        )
    assert words_by_source == {name: round(target) for name, target in targets.items()}
    assert sum(size != 16 for size in words_by_slot.values()) <= len(names)
    assert all(row.taken == words_by_doc[row.doc_id] <= 3 * row.size for row in usage)
    sampled_words = [
        (segment.doc_id, segment.epoch, word)
        for segment in segments
        for word in range(segment.start, segment.stop)
    ]
    assert len(set(sampled_words)) == len(sampled_words)

    assert_rows_equal(
        mix_sources(
            frame(spark, SOURCE_DOCS_SCHEMA, rows[::-1]).repartition(5), config
        ).pieces,
        segments,
    )
    assert_native_plan(mixture.usage, capsys)


def test_resampling_emits_one_row_per_sampled_copy(spark):
    rare_rows = [
        (None, "a b", "rare", 1),
        (1, "c\td", "rare", 2),
        (1, "c\td", "rare", 2),
    ]
    blank_rows = [(2, None, "rare", 3), (3, " \n", "empty", 4)]
    rows = [
        *rare_rows,
        *blank_rows,
        (4, "x " * 300_000, None, 5),
        (5, "y", "unwanted", 6),
    ]
    resampled_df = resample_documents(
        frame(spark, f"{SOURCE_DOCS_SCHEMA}, copies int", rows),
        MixtureConfig({"rare": 1, "empty": 1, None: 1}),
    )
    assert_rows_equal(resampled_df, [*rare_rows * 3, rows[5]])


def test_empty_input_and_null_texts_produce_no_samples(spark):
    assert mix_sources(
        frame(spark, SOURCE_DOCS_SCHEMA, []), MixtureConfig((1,))
    ).usage.isEmpty()
    usage_df = mix_sources(
        frame(spark, SOURCE_DOCS_SCHEMA, [(1, None, None)] * 2), MixtureConfig((1,))
    ).usage
    assert_rows_equal(usage_df.drop("text_hash"), [(1, None, 0, 0, 0.0, 0)] * 2)


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 1 sources"):
        mix_sources(
            frame(spark, SOURCE_DOCS_SCHEMA, [(1, "a", "x"), (2, "b", "y")]),
            MixtureConfig((1,), max_sources=1),
        )
