import random

import pytest

from tests.llm.support import create_docs_df
from tests.support import assert_rows_equal, data_dir, frame
from tillflow.llm import queries
from tillflow.llm.language import fit_language_model, identify_languages

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic syllables. The two languages in each family share most of them.
SYLLABLES = {
    "da": "ka lo ne ri øj",
    "nb": "ka lo ne ri øy",
    "es": "ma tu se bo ción",
    "pt": "ma tu se bo ção",
    "xx": "жи ва ду",
}


def generate_text(language, seed, word_count=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3))
        for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 12 + ["da"] * 300
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        rows[0],
        (None, "no id", "ii"),
        (900, None, "nn"),
        (901, "12 34", "dd"),
        (902, "no label", None),
    ]
    return fit_language_model(
        frame(spark, LABELLED_DOCS_SCHEMA, rows + edge_cases), max_examples=60
    )


def test_related_languages_share_a_family_with_pairwise_classifiers(model):
    assert [family.languages for family in model.families] == [
        ("da", "nb"),
        ("es", "pt"),
        ("xx",),
    ]
    assert [list(family.duels) for family in model.families] == [
        [("da", "nb")],
        [("es", "pt")],
        [],
    ]


def test_unlisted_languages_are_grouped_by_similarity(spark):
    rows = [
        (n, generate_text(language, n), language)
        for n, language in enumerate(["da", "nb", "es", "xx"] * 12)
    ]
    fitted_model = fit_language_model(
        frame(spark, LABELLED_DOCS_SCHEMA, rows), families={}
    )
    assert [family.languages for family in fitted_model.families] == [
        ("da", "nb"),
        ("es",),
        ("xx",),
    ]


def test_distinguishes_similar_languages_in_unseen_texts(model):
    for seed, language in enumerate([*SYLLABLES] * 20, 1000):
        predicted, score = model.predict(generate_text(language, seed).upper())
        assert predicted == language and 0.5 < score <= 1


def test_prediction_uses_full_text_of_long_document(model):
    assert (
        model.predict(
            generate_text("es", 1, 12_000) + " " + generate_text("nb", 2, 150_000)
        )[0]
        == "nb"
    )


def test_texts_without_letters_are_undetermined_and_columns_pass_through(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "12 + 3 🎁"),
        (3, generate_text("xx", 5)),
    ]
    docs_df = frame(
        spark,
        "doc_id bigint, text string, SCORE string, row int",
        [(*row, "old", 7) for row in rows],
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == ["doc_id", "text", "row", "lang_pred", "score"]
    assert_rows_equal(
        predictions_df.selectExpr("row", "lang_pred", "score > 0"),
        [(7, "und", False)] * 4 + [(7, "xx", True)],
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_df = frame(spark, LABELLED_DOCS_SCHEMA, [])
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).isEmpty()
    assert_rows_equal(
        identify_languages(create_docs_df(spark, ["word"]), untrained_model),
        [(0, "word", "und", 0.0)],
    )


def test_accuracy_on_first_two_words_of_held_out_documents(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.01"), "documents")
    fitted_model = fit_language_model(docs_df.filter("doc_id % 4 > 0"))
    examples = [
        (" ".join(row.text.split()[:2]), row.lang)
        for row in docs_df.filter("doc_id % 4 = 0").collect()
    ]
    assert sum(
        fitted_model.predict(text)[0] == language for text, language in examples
    ) >= 0.95 * len(examples)


def test_accuracy_on_held_out_documents(spark):
    sf_dir = data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang
        for row in predictions_df.filter("held_out")
        .select("lang_pred", "lang")
        .collect()
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)
