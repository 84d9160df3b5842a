import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import DOCS_SCHEMA, create_docs_df, random_text, words
from tests.support import assert_rows_equal, frame
from tillflow.llm import odd_sketches
from tillflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tillflow.llm.odd_sketches import SimilarityConfig


def brute_force_groups(texts, similarity):
    shingle_sets = []
    for text in texts:
        tokens, width = (text or "").encode().lower().split(), similarity.shingle_words
        shingle_sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return edited


def build_sketch(shingles):
    return np.frombuffer(
        odd_sketches.odd_sketch(odd_sketches.minhash_samples(shingles)), np.uint64
    )[None]


@pytest.mark.parametrize("percent, tolerance", [(98, 0.01), (85, 0.03)])
def test_jaccard_estimate_error_decreases_with_similarity(percent, tolerance):
    distances, margin = [], 5 * (100 - percent)
    for seed in range(200):
        union = SimilarityConfig(1).shingles(
            " ".join(f"{seed}/{n}" for n in range(1000)).encode()
        )
        union = np.random.default_rng(seed).permutation(union)
        distances.append(
            odd_sketches.hamming_distances(
                build_sketch(union[margin:]), build_sketch(union[:-margin])
            )[0, 0]
        )
    errors = odd_sketches.estimate_jaccard(np.array(distances)) - percent / 100
    assert np.sqrt(np.mean(errors**2)) < tolerance
    assert max(distances) <= SimilarityConfig(1, percent).most_differing_bits()


@pytest.mark.parametrize(
    "similarity, block_load",
    [(SimilarityConfig(3, 85), 2048), (SimilarityConfig(5, 80), 4)],
)
def test_groups_match_brute_force_regardless_of_bucket_skew(
    spark, similarity, block_load
):
    rng = random.Random(1)
    base_words = words(rng, 100)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    # With three-word shingles, the last two variants are exactly at the similarity threshold.
    variants = [
        *edit_chain,
        *(apply_random_edits(rng, base_words, rng.randrange(1, 5)) for _ in range(70)),
        base_words[:19],
        base_words[:22],
    ]
    texts = [" ".join(variant) for variant in variants]
    texts += [
        None,
        None,
        "",
        " \t",
        "a b",
        "A\vB",
        "b a",
        "a\xa0b",
        "É",
        "é",
        *texts[:5],
    ]
    rng.shuffle(texts)
    expected = brute_force_groups(texts, similarity)
    assert 15 < sum(is_kept for *_, is_kept in expected) < 85
    assert_rows_equal(
        group_near_duplicates(
            create_docs_df(spark, texts), similarity, block_load
        ).drop("text_hash"),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 50)
    long_text = random_text(2, 100_000)
    retained_rows = [
        (1, text),
        (None, text),
        (2, random_text(3, 50)),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text[:200_000]),
    ]
    rows = [
        (*row, "mine")
        for row in (
            *retained_rows,
            (1, text),
            (2, text.upper()),
            (7, f"{text} {long_text}"),
        )
    ]
    assert_rows_equal(
        drop_near_duplicates(frame(spark, f"{DOCS_SCHEMA}, kept string", rows)),
        rows[: len(retained_rows)],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(frame(spark, DOCS_SCHEMA, [])).isEmpty()
