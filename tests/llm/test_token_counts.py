"""Tests for token counts against a whole-text Viterbi reference with no trie or pre-tokenization."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.llm.queries import document_token_counts
from cellarbook.llm.tables import PIECE_MODEL_FILE, read_table, tokenizer_path
from cellarbook.llm.token_counts import (
    BYTE_PENALTY,
    COST_UNIT,
    UnigramVocabulary,
    count_tokens,
    load_piece_scores,
    build_prefix_trie,
)
from tests.compare import rows
from tests.llm.build import documents, get_physical_plan

SCORES = {
    " ": -3,
    "a": -2,
    "b": -2,
    "ab": -4,
    " a": -3.5,
    "bab": -7,
    "  ": -4,
    "é": -5,
    "aé": -5.5,
    " abba": -6,
}


def reference_token_count(
    text: str, scores: dict[str, float], byte_score: float
) -> int:
    text, best = text and f" {text}", [(0, 0)]
    for end in range(1, len(text) + 1):
        num_bytes = len(text[end - 1].encode())
        candidates = [
            (
                best[-1][0] - num_bytes * round(byte_score / COST_UNIT),
                best[-1][1] + num_bytes,
            )
        ]
        for start in range(max(end - 16, 0), end):
            if text[start:end] in scores:
                candidates.append(
                    (
                        best[start][0] - round(scores[text[start:end]] / COST_UNIT),
                        best[start][1] + 1,
                    )
                )
        best.append(min(candidates))
    return best[-1][1]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab é😀\n"), min_size=1))
def test_counts_match_most_likely_segmentation(texts):
    counts = UnigramVocabulary(SCORES).count(pa.array(texts)).field("n_tokens")
    assert counts.to_pylist() == [
        reference_token_count(text, SCORES, -7 - BYTE_PENALTY) for text in texts
    ]


def test_trie_stores_shared_prefix_once():
    parents, labels, _, terminals = build_prefix_trie(
        pa.array([b"ab", b"abc", b"ad", b"b"])
    )
    assert (parents.tolist(), labels.tobytes(), terminals.tolist()) == (
        [0, 0, 0, 1, 1, 3],
        b"\0abbdc",
        [3, 5, 4, 2],
    )


def test_handles_ties_and_null_empty_duplicate_and_long_texts(spark):
    docs = documents(
        spark,
        [None, "", "bab", "bab", "abba" + " abba" * 600_000],
        clashing=["n_tokens"],
    )
    counts_df = count_tokens(docs, UnigramVocabulary(SCORES))
    expected = [(0, 0, 0), (1, 0, 0), (2, 1, 3), (3, 1, 3), (4, 600_001, 600_001)]
    assert rows(counts_df, "doc_id", "n_pretokens", "n_tokens") == expected
    assert rows(count_tokens(documents(spark, []), UnigramVocabulary(SCORES))) == []


def test_sample_corpus_counts_match_reference_and_approximate_bpe(spark, sample_dir):
    model_path = tokenizer_path(PIECE_MODEL_FILE)
    counts_df = document_token_counts(spark, sample_dir)
    assert get_physical_plan(counts_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(counts_df)
    texts = [
        text
        for _, text in rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    counts = [count for _, count in rows(counts_df, "doc_id", "n_tokens")]
    scores = load_piece_scores(model_path)
    byte_score = min(scores.values()) - BYTE_PENALTY
    assert counts[:60] == [
        reference_token_count(text, scores, byte_score) for text in texts[:60]
    ]
    bpe_token_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        texts
    )
    assert sum(counts) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.02)
