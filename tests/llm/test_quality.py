"""Tests for quality classification on held-out labels and shrinkage of site priors."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cellarbook.llm.quality import (
    TextClassifier,
    fit_text_classifier,
    filter_by_quality,
    score_quality,
)
from cellarbook.llm.tables import read_table
from tests.compare import rows
from tests.llm.build import documents, prose, table

SITE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, site string, folder string"


@pytest.fixture(scope="module")
def classifier(spark, sample_dir) -> TextClassifier:
    labels = read_table(spark, sample_dir, "labels").filter("doc_id % 2 = 0")
    return fit_text_classifier(
        read_table(spark, sample_dir, "documents"), labels, max_examples=150
    )


def score_site_documents(spark, site_docs: list[tuple[str, str, float]]) -> list[tuple]:
    """Score documents given as (host, path, evidence) and return (doc_id, prior, keep) rows."""

    class StubClassifier:
        base_log_odds = 0.0

        def evidence(self, texts: pa.Array) -> pa.Array:
            return texts.cast(pa.float64())

    records = [
        (doc_id, str(evidence), host, path)
        for doc_id, (host, path, evidence) in enumerate(site_docs)
    ]
    scored_df = score_quality(
        table(spark, SITE_DOCUMENTS_SCHEMA, records), StubClassifier(), "site", "folder"
    )
    return rows(scored_df, "doc_id", "prior", "keep")


def test_per_class_recall_on_held_out_labels(spark, sample_dir, classifier):
    scored_df = score_quality(
        read_table(spark, sample_dir, "documents"), classifier, "source", "lang"
    )
    held_out_df = read_table(spark, sample_dir, "labels").filter("doc_id % 2 = 1")
    predictions = rows(scored_df.join(held_out_df, "doc_id"), "quality", "keep")
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        is_correct = [
            keep == quality for label, keep in predictions if label == quality
        ]
        assert len(is_correct) > 15 and sum(is_correct) >= min_recall * len(is_correct)


def test_priors_back_off_from_path_to_host_to_corpus(spark):
    neutral_sites = [
        ("good", "/a"),
        ("good", "/new"),
        ("new", "/a"),
        ("spam", "/new"),
        ("spam", "/a"),
        ("good", "/forum"),
    ]
    site_docs = [(host, path, 0) for host, path in neutral_sites]
    site_docs += [
        (host, path, evidence)
        for host, evidence in (("good", 9), ("spam", -9))
        for path in ("/a", "/b", "/c")
    ] * 40
    site_docs += [("good", "/forum", -9)] * 20
    actual = score_site_documents(spark, site_docs)[:6]
    priors = [prior for _, prior, _ in actual]
    assert (
        priors[:5] == sorted(priors[:5], reverse=True)
        and priors[0] > 0.95
        and priors[4] < 0.05
    )
    assert priors[2] == pytest.approx(124 / 268, abs=0.001)
    assert [keep for _, _, keep in actual] == [True, True, False, False, False, False]


def test_priors_shrink_to_corpus_mean_when_sites_differ_only_by_noise(spark):
    rng = random.Random(1)
    site_docs = [
        (f"host{i % 100}", f"/{i % 3}", 9 if rng.random() < 0.7 else -9)
        for i in range(1500)
    ]
    assert all(
        abs(prior - 0.7) < 0.12
        for _, prior, _ in score_site_documents(spark, site_docs)
    )


def test_handles_null_blank_duplicate_and_long_rows(spark, classifier):
    good_text = "\n".join(map(prose, range(4)))
    spam_text = prose(2).upper().replace(" ", "!! ")
    records = [
        (1, good_text, None, None),
        (1, good_text, None, None),
        (None, good_text, "a", None),
        (2, None, "a", "/"),
    ]
    records += [(3, " \n", "a", "/"), (4, spam_text * 4000, None, "/")]
    docs = table(
        spark,
        SITE_DOCUMENTS_SCHEMA,
        records,
        clashing=["score", "host", "keep", "salt"],
    )
    filtered_df = filter_by_quality(docs, classifier, "site", "folder")
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id", "keep") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]


def test_classifier_without_labels_keeps_documents_with_neutral_score(spark):
    docs = documents(spark, ["Some words."])
    empty_classifier = fit_text_classifier(
        docs, table(spark, "doc_id bigint, quality int", [(0, None), (7, 1)])
    )
    assert rows(
        score_quality(docs, empty_classifier, "doc_id", "doc_id"), "score", "keep"
    ) == [(0.5, True)]
    assert (
        rows(score_quality(documents(spark, []), empty_classifier, "doc_id", "doc_id"))
        == []
    )
