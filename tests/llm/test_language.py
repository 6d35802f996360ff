"""Tests for language identification against a pure-Python naive Bayes reference and held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest

from cellarbook.llm import language
from cellarbook.llm.queries import document_languages
from cellarbook.llm.tables import read_table
from tests.compare import rows
from tests.llm.build import documents, get_physical_plan, prose, table

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ü tz ung ne"}
LABELLED_EXAMPLES = [
    (prose(seed, 30, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["aa", "aa", "aa", "bb", "bb"])
]
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    invalid_examples = [(None, "aa"), ("123", "cc"), ("kalo", None)]
    return language.fit_language_model(
        table(
            spark,
            LABELLED_SCHEMA,
            LABELLED_EXAMPLES + invalid_examples,
            clashing=["bucket", "count"],
        )
    )


def count_ngrams(text: str) -> Counter:
    padded = f" {text.lower().replace('.', '')} "
    return Counter(
        padded[start : start + n]
        for n in (1, 2, 3, 4)
        for start in range(len(padded) - n + 1)
    )


def test_score_matches_naive_bayes_posterior(model):
    counts = {
        lang: sum(
            (count_ngrams(text) for text, label in LABELLED_EXAMPLES if label == lang),
            Counter(),
        )
        for lang in SYLLABLES
    }
    pooled_counts = counts["aa"] + counts["bb"]

    def likelihood(ngram: str, lang: str) -> float:
        background_prob = (pooled_counts[ngram] + 1) / (
            pooled_counts.total() + language.NUM_BUCKETS
        )
        return (counts[lang][ngram] + language.SMOOTHING * background_prob) / (
            counts[lang].total() + language.SMOOTHING
        )

    odds = (
        3
        / 2
        * math.prod(
            likelihood(ngram, "aa") / likelihood(ngram, "bb")
            for ngram in count_ngrams("ne").elements()
        )
    )
    (prediction,) = model.predict(pa.array(["NE!"])).to_pylist()
    assert model.languages == ("aa", "bb")
    assert prediction == {
        "lang_pred": "aa" if odds > 1 else "bb",
        "score": pytest.approx(max(odds, 1) / (1 + odds)),
    }


def test_batch_scores_match_individual_scores(model):
    texts = ["ne", "", "kalo " * 13_106, "ne", "ü", "ne"]
    batch_scores = model.predict(pa.array(texts)).field("score").to_pylist()
    assert batch_scores == pytest.approx(
        [model.predict(pa.array([text])).field("score")[0].as_py() for text in texts]
    )


def test_handles_null_non_alphabetic_duplicate_and_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 ½ _ \0",
        "kalomi",
        "kalomi",
        "kalo " * 5000 + "schütz " * 400_000,
    ]
    docs = documents(spark, texts, clashing=["score", "lang_pred"])
    actual = rows(
        language.identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in actual] == ["und", "und", "und", "aa", "aa", "bb"]
    assert [round(score) for _, _, score in actual] == [0, 0, 0, 1, 1, 1]
    assert rows(
        language.filter_by_language(docs, model, ["aa"]), "doc_id", "score"
    ) == [(3, "extra"), (4, "extra")]
    assert rows(language.identify_language(documents(spark, []), model)) == []


def test_rejects_unknown_script_but_keeps_text_quoting_it(spark, model):
    docs = documents(
        spark,
        ["Это другой язык.", "这是另一种语言", "Kalomi sune kalomi да язык sune."],
    )
    scores = [
        score
        for _, score in rows(language.identify_language(docs, model), "doc_id", "score")
    ]
    assert scores == pytest.approx([0, 0, 20 / 26], abs=0.01)
    assert rows(language.filter_by_language(docs, model), "doc_id") == [(2,)]


def test_breaks_ties_alphabetically(spark):
    tied_model = language.fit_language_model(
        table(spark, LABELLED_SCHEMA, [("same", "zz"), ("same", "yy")])
    )
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "yy", "score": 0.5}
    ]


def test_empty_model_predicts_undetermined_and_keeps_documents(spark):
    empty_model = language.fit_language_model(table(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, ["kalo"])
    assert rows(language.identify_language(docs, empty_model)) == [
        (0, "kalo", "und", 0.0)
    ]
    assert rows(language.filter_by_language(docs, empty_model)) == [(0, "kalo")]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir)
    assert get_physical_plan(predictions_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(predictions_df)
    held_out_df = predictions_df.filter("held_out").join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = [
        predicted == label
        for predicted, label in rows(held_out_df, "lang_pred", "lang")
    ]
    assert len(is_correct) > 200 and sum(is_correct) >= 0.99 * len(is_correct)
