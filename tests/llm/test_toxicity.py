"""Tests for toxicity filtering. All insults and their obfuscated variants are synthetic test data."""

import math

import pytest

from tests.llm.support import DOCS_SCHEMA, create_docs_df
from tests.support import assert_rows_equal, data_dir, frame
from tillflow.llm import queries
from tillflow.llm.toxicity import (
    SEED_LEXICON,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot*": 5.0, "loser": 3.0, "go away": 2.0},
    exceptions=["idiot savant", "do not go away"],
    bias=-3,
)


def expected_score(weight, word_count):
    return 1 / (1 + math.exp(3 - weight / math.sqrt(1 + word_count / 100)))


def test_scores_reflect_normalized_matches_exceptions_and_length(spark):
    cases = {
        None: (0, 0),
        "": (0, 0),
        "IDIOTS!": (5, 1),
        "1d10t": (5, 1),
        "id!ot": (5, 1),
        "іdiоt": (5, 1),
        "id\u200biot": (5, 1),
        "ｉｄｉｏｔ": (5, 1),
        "l0$er, loser": (6, 2),
        "an i.d.1.o.t and l o s e r": (8, 4),
        "idioooot, not looser": (5, 3),
        "GΟ ΑWΑΥ": (2, 2),
        "closer to losers": (0, 3),
        "go\n  away": (2, 2),
        "do not go away, idiot savant": (0, 6),
        "idiot savant idiot": (5, 3),
        "calm " * 200_000 + "idiot " * 100: (500, 200_100),
    }
    scores = dict(
        score_toxicity(create_docs_df(spark, cases), LEXICON)
        .select("doc_id", "score")
        .collect()
    )
    assert [scores[n] for n in range(len(cases))] == pytest.approx(
        [expected_score(*case) for case in cases.values()]
    )


def test_drop_toxic_keeps_clean_rows_and_preserves_columns(spark):
    clean_rows = [(None, "hello", "a"), (1, None, "b"), (2, "", None), (2, "", None)]
    docs_df = frame(
        spark,
        f"{DOCS_SCHEMA}, score string",
        [*clean_rows, (2, "idiot", "c"), (None, "idiot", "d")],
    )
    assert_rows_equal(drop_toxic(docs_df, LEXICON), clean_rows)
    assert drop_toxic(docs_df, Lexicon({}, ())).count() == 6


def test_learns_stem_without_overfitting_to_near_duplicate_toxic_texts(spark):
    suffixes = "a e o u ka ke ko ku".split()
    texts = [f"the day number {n} was fine and warm" for n in range(120)]
    texts += [
        f"the day was grumbo{suffixes[n % 8]} and grumbo{suffixes[n // 8]} fine"
        for n in range(24)
    ]
    texts += [f"the harbour was grumboa grumboe on day {'x' * n}" for n in range(8)]
    labels = [(n, int(n >= 120)) for n in range(len(texts))] + [
        (None, 1),
        (0, None),
        (999, 1),
        (130, 1),
    ]
    lexicon = fit_lexicon(
        create_docs_df(spark, [*texts, None]), frame(spark, LABELS_SCHEMA, labels)
    )
    unseen_df = create_docs_df(
        spark, ["a GRUMB0zzz grumboyy day", "the harbour was fine", "you stupid idiot"]
    )
    assert_rows_equal(drop_toxic(unseen_df, lexicon).select("doc_id"), [(1,)])


def test_learns_exception_phrase_from_non_toxic_examples(spark):
    texts = [f"the day number {n} was fine" for n in range(200)] + [
        f"{n} gave me grumbo soup" for n in range(20)
    ]
    texts += [f"you {n} grumbo {n} fine" for n in range(20)] + [
        f"grumbo {n} was the day" for n in range(20)
    ]
    lexicon = fit_lexicon(
        create_docs_df(spark, texts),
        frame(spark, LABELS_SCHEMA, [(n, int(n >= 220)) for n in range(260)]),
    )
    unseen_df = create_docs_df(
        spark,
        [
            "Grumbo soup, and more grumbo soup!",
            "what a grumbo",
            "grumbo soup for a grumbo",
        ],
    )
    assert "grumbo soup" in lexicon.exceptions
    assert_rows_equal(drop_toxic(unseen_df, lexicon).select("doc_id"), [(0,)])


def test_falls_back_to_seed_lexicon_when_a_class_is_missing(spark):
    empty_df = frame(spark, DOCS_SCHEMA, [])
    assert fit_lexicon(empty_df, frame(spark, LABELS_SCHEMA, [])) == SEED_LEXICON
    assert (
        fit_lexicon(
            create_docs_df(spark, ["fine"]), frame(spark, LABELS_SCHEMA, [(0, 0)])
        )
        == SEED_LEXICON
    )
    assert score_toxicity(empty_df).isEmpty()


def test_f1_score_on_held_out_documents(spark):
    sf_dir = data_dir("sf0.01")
    predictions_df = queries.document_toxicity(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    pairs = [
        (row.predicted, row.toxic)
        for row in predictions_df.filter("held_out").collect()
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 10 and 2 * true_positives >= 0.9 * sum(map(sum, pairs))
