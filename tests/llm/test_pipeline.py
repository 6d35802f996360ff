"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cellarbook.llm.tables import BYTE_BPE_FILE, read_table, tokenizer_path
from cellarbook.session import materialize
from tests.compare import rows
from tests.llm.build import prose, table
from tests.test_retries import fail_first_task_attempt

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose(500, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 60 + 5 * doc_id) for doc_id in range(30)} | {
    30: prose(30, 5000)
}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id).replace(" ", "### ") for doc_id in range(100, 110)
}
NON_ALPHABETIC_DOCS = {200: None, 201: "", 202: "12 34"}
DUPLICATE_DOCS = {300: CLEAN_DOCS[3], 301: f"{CLEAN_DOCS[30]} Lo."}
CONTAMINATED_DOCS = {400: f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | NON_ALPHABETIC_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (5, CLEAN_DOCS[5]),
    ]
    docs = [
        (
            doc_id,
            text,
            "aa" if doc_id % 4 else None,
            "web" if doc_id % 3 else None,
            None,
        )
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 2 == 0
    ] + [(1, None)]
    tables = {
        "documents": table(
            spark,
            DOCUMENTS_SCHEMA,
            docs,
            clashing=["score", "matches", "row", "coded", "token_ids"],
        ),
        "labels": table(spark, "doc_id bigint, quality int", labels),
        "benchmark": table(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_drops_only_expected_rows_with_task_retries(spark, folder):
    docs = read_table(spark, folder, "documents")
    for (_, stage), expected_dropped in zip(
        corpus_pipeline.STAGES,
        (NON_ALPHABETIC_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS),
    ):
        filtered_df = materialize(stage(spark, fail_first_task_attempt(docs), folder))
        assert filtered_df.dtypes == docs.dtypes
        assert set(rows(filtered_df)) == {
            row for row in rows(docs) if row[0] not in expected_dropped
        }
        docs = filtered_df


def test_outputs_one_tokenized_row_per_clean_document(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    expected = [
        (doc_id, text, tokenizer.encode(text).ids)
        for doc_id, text in CLEAN_DOCS.items()
    ]
    assert (
        rows(corpus_pipeline.run(spark, folder), "doc_id", "text", "token_ids")
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_all_null_row(spark, folder, name, stage):
    assert rows(stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder)) == []
    assert rows(
        stage(spark, table(spark, DOCUMENTS_SCHEMA, [(None,) * 5]), folder), "doc_id"
    ) == [(None,)]
