import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgermart.llm import queries
from ledgermart.llm.language_id import (
    fit_mixture_weights,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm import samples

# Synthetic languages, each with a different alphabet.
ALPHABETS = {"aa": "abcdeo", "bb": "eklmno", "cc": "aéstuß"}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(samples.generate_words(num_words, seed, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(language, 3_000, seed=1) for language in ALPHABETS]
    return train_language_model(
        samples.make_documents(spark, texts, langs=list(ALPHABETS))
    )


def run_language_id(spark, model, texts: list, **options) -> list:
    predictions_df = identify_languages(
        samples.make_documents(spark, texts), model, **options
    )
    return predictions_df.orderBy("doc_id").collect()


def test_mixture_weights_match_maximum_likelihood_grid_search():
    likelihoods = np.random.default_rng(1).random((2, 200), np.float32) ** 4
    weights, log_likelihood = fit_mixture_weights(
        likelihoods, np.array([0, 200]), np.ones((2, 1), np.float32), 100
    )
    grid = np.linspace(0.001, 0.999, 999)
    grid_scores = np.log(
        np.outer(grid, likelihoods[0]) + np.outer(1 - grid, likelihoods[1])
    ).sum(axis=1)
    assert weights[0, 0] == pytest.approx(grid[grid_scores.argmax()], abs=0.002)
    assert log_likelihood[0] == pytest.approx(grid_scores.max(), abs=0.01)


def test_identifies_languages_and_shares_in_multilingual_documents(spark, model):
    mixes = [{"bb": 100}, {"cc": 70, "aa": 30}, {"aa": 50, "bb": 30, "cc": 20}]
    texts = [
        " ".join(generate_text(*part) for part in mix.items()).title() for mix in mixes
    ]
    for mix, row in zip(mixes, run_language_id(spark, model, texts)):
        assert [language for language, _ in row.languages] == list(mix)
        assert [100 * share for _, share in row.languages] == pytest.approx(
            [*mix.values()], abs=3
        )
        assert (row.lang_pred, row.score) == pytest.approx(tuple(row.languages[0]))


def test_penalty_prevents_loanword_from_adding_a_language(spark, model):
    text = f"{generate_text('aa', 200)} klmnklmn"
    assert len(run_language_id(spark, model, [text])[0].languages) == 1
    assert len(run_language_id(spark, model, [text], penalty=0.5)[0].languages) == 2


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    texts = [
        None,
        "",
        " 12 … 🙂",
        "слова на незнакомом языке",
        "é",
        generate_text("aa", 20),
    ]
    rows = run_language_id(spark, model, texts)
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[3].score < 0.1
    filtered_df = filter_by_language_score(samples.make_documents(spark, texts), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 5]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = samples.make_edge_case_documents(spark)
    empty_df = samples.make_documents(spark, [])
    rows = identify_languages(
        edge_case_df.withColumn("score", lit("old")), train_language_model(edge_case_df)
    ).collect()
    assert len(rows) == edge_case_df.count()
    assert all(row.lang_pred == ("en" if row.text else "und") for row in rows)
    samples.assert_preserves_conflicting_columns(rows)

    untrained_model = train_language_model(empty_df)
    assert {
        row.lang_pred
        for row in identify_languages(edge_case_df, untrained_model).collect()
    } == {"und"}
    assert (
        filter_by_language_score(edge_case_df, untrained_model).count()
        == edge_case_df.where("text > ''").count()
    )
    assert identify_languages(empty_df, untrained_model).collect() == []


def test_accuracy_on_held_out_documents(spark, small_extracts):
    documents = queries.read_documents(spark, small_extracts)
    rows = (
        queries.document_languages(spark, small_extracts)
        .join(documents, "doc_id")
        .collect()
    )
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
