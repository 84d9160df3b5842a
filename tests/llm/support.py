"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed: int, word_count: int) -> str:
    return " ".join(words(random.Random(seed), word_count))


def create_docs_df(spark, texts):
    return frame(spark, DOCS_SCHEMA, enumerate(texts))


def assert_native_plan(df, capsys):
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    df.explain()
    plan = capsys.readouterr().out
    assert not [
        name
        for name in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
        if name in plan
    ]
