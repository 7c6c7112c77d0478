"""Test language identification on held-out documents and mixed-language texts with known proportions."""

import pytest
from pyspark.sql.functions import avg, col

from crossquote.llm import queries
from crossquote.llm.corpus import read_documents
from crossquote.llm.languages import fit_language_model, identify_languages
from tests.llm.builders import (
    make_documents,
    make_edge_case_rows,
    prose,
    to_sorted_tuples,
    with_clashing_columns,
)

ALPHABETS = {"first": "aeinorst", "second": "aeiouklm", "third": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(1, None, "first"), (2, "123", "digits"), (3, "unlabelled", None)]
    return fit_language_model(make_documents(spark, rows))


def test_predicts_language_of_held_out_documents(spark, sample_data):
    predictions_df = queries.document_languages(spark, sample_data).join(
        read_documents(spark, sample_data), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg((col("lang_pred") == col("lang")).cast("int")))
        .first()[0]
        >= 0.98
    )


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, model):
    first, second, third = (prose(99, 2000, letters) for letters in ALPHABETS.values())
    rows = [
        (1, first[:3000] + second[:7000]),
        (2, first[:5000] + second[:3000] + third[:1100]),
        (3, f"{first} где"),
    ]
    bilingual, trilingual, monolingual = (
        identify_languages(make_documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert bilingual.shares == pytest.approx({"first": 0.3, "second": 0.7}, abs=0.02)
    assert (bilingual.lang_pred, bilingual.score) == (
        "second",
        pytest.approx(0.7, abs=0.02),
    )
    assert trilingual.shares == pytest.approx(
        {"first": 0.5, "second": 0.3, "third": 0.2}, abs=0.02
    )
    assert monolingual.shares == {"first": 1.0}


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    assert model.languages == tuple(ALPHABETS)
    docs = with_clashing_columns(
        make_documents(spark, [*make_edge_case_rows(), (1, "🙂 ½ —")])
    )
    predictions = identify_languages(docs, model, keep=docs.columns).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.shares) == ("und", 0, {})


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    assert to_sorted_tuples(
        identify_languages(make_documents(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0, {})]
    assert identify_languages(make_documents(spark, []), empty_model).isEmpty()
