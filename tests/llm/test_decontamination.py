import random
import re
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    assert_native_plan,
    create_docs_df,
    random_text,
    words,
)
from tests.support import assert_rows_equal, frame
from tillflow.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(texts, items):
    for doc_id, text in enumerate(texts):
        doc_words = re.findall(r"[^\W_]+", text.lower())
        for item_id, item in enumerate(items):
            item_words = item.split()
            window, max_mismatches = min(len(item_words), 13), (
                len(item_words) >= 7
            ) + (len(item_words) >= 13)
            starts_by_offset = {}
            for start in range(len(doc_words) - window + 1):
                for item_start in range(len(item_words) - window + 1):
                    if (
                        sum(
                            a != b
                            for a, b in zip(
                                doc_words[start : start + window],
                                item_words[item_start:],
                            )
                        )
                        <= max_mismatches
                    ):
                        starts_by_offset.setdefault(start - item_start, []).append(
                            start
                        )
            for offset, starts in starts_by_offset.items():
                yield doc_id, item_id, min(starts), max(starts) + window, min(
                    starts
                ) - offset


def test_overlaps_match_brute_force(spark, capsys):
    rng = random.Random(1)
    items = [
        " ".join(words(rng, count, 30)) for count in (6, 7, 12, 13, 14, 20, 40)
    ] + ["ha " * 15]
    texts = []
    for _ in range(200):
        passage = [
            word if rng.random() > 0.15 else "other"
            for word in rng.choice(items).split()
        ]
        prefix, suffix = (words(rng, rng.choice([0, 0, 9]), 30) for _ in range(2))
        texts.append(
            rng.choice([" ", ",\n", " - "])
            .join(prefix + passage[rng.randrange(2) :] + suffix)
            .upper()
        )
    overlaps_df = find_overlaps(
        create_docs_df(spark, texts), frame(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    expected = list(brute_force_overlaps(texts, items))
    assert 50 < len({row[0] for row in expected}) < 150
    assert_rows_equal(overlaps_df.drop("text_hash"), expected)
    assert_native_plan(overlaps_df, capsys)


def test_short_items_match_in_full_within_substitution_limit(spark):
    items = {
        length: [f"i{length}w{n}" for n in range(length)] for length in range(1, 14)
    }
    variants = [
        (length, changed)
        for length in items
        for n in range(3)
        for changed in combinations(range(length), n)
    ]
    texts = [
        " ".join(
            ["before"] * (doc_id % 2)
            + ["other" if n in changed else w for n, w in enumerate(items[length])]
        )
        for doc_id, (length, changed) in enumerate(variants)
    ]
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(length, " ".join(item)) for length, item in items.items()],
    )
    expected = [
        (doc_id, length, doc_id % 2, doc_id % 2 + length, 0)
        for doc_id, (length, changed) in enumerate(variants)
        if len(changed) <= (length >= 7) + (length >= 13)
    ]
    assert_rows_equal(
        find_overlaps(create_docs_df(spark, texts), benchmark_df).drop("text_hash"),
        expected,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))
    assert OverlapRule(13, 3, ("1111", "11011")).lead == 9


@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(short_masks=()), OverlapRule(13, 3, ("1111", "11011"))],
)
def test_spaced_seeds_tolerate_allowed_substitutions_at_every_length(rule):
    for length in range(1, rule.window + 1):
        seed_pattern = "|".join(rule.masks_for(length)).replace("0", ".")
        for changed in combinations(range(length), rule.allowed(length)):
            assert re.search(
                seed_pattern,
                "".join("0" if n in changed else "1" for n in range(length)),
            )


def test_contamination_is_evaluated_per_row_with_null_and_duplicate_ids(spark):
    item_text = random_text(1, 20)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿"
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, item_text),
            (1, item_text),
            (None, item_text),
            (2, None),
            (3, ""),
            (4, cjk_text),
        ],
    )
    clean_rows = [(1, None), (2, ""), (None, "fine"), (5, "fine"), (5, "fine")]
    contaminated_rows = [
        (None, item_text),
        (5, item_text),
        (6, f"{random_text(2, 100_000)} {item_text}"),
        (7, item_text),
        (7, item_text),
    ]
    rows = [
        (*row, "mine", "too")
        for row in (*clean_rows, *contaminated_rows, (8, f"他说{cjk_text}了"))
    ]
    docs_df = frame(spark, f"{DOCS_SCHEMA}, words string, text_hash string", rows)
    assert_rows_equal(drop_contaminated(docs_df, benchmark_df), rows[:5])
    assert_rows_equal(
        flag_contaminated(docs_df, benchmark_df).select(
            "words", "contaminated", "n_items", "overlap_words"
        ),
        [("mine", False, 0, 0)] * 5
        + [("mine", True, 2, 20)] * 5
        + [("mine", True, 1, 14)],
    )


def test_empty_tables_have_no_overlaps(spark):
    assert (
        drop_contaminated(
            create_docs_df(spark, [random_text(1, 20)]),
            frame(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
    assert flag_contaminated(
        frame(spark, DOCS_SCHEMA, []),
        frame(spark, BENCHMARK_SCHEMA, [(1, random_text(1, 20))]),
    ).isEmpty()
