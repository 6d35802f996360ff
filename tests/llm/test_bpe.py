"""Test the token automaton against a reference BPE implementation and the codec against `tokenizers`."""

from __future__ import annotations

import hashlib
import json
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarbook.llm.automaton import FEW_WORDS, TokenAutomaton
from cellarbook.llm.bpe import BytePairCodec, CompiledTokenizer
from cellarbook.llm.queries import bpe_round_trip
from cellarbook.llm.tables import BYTE_BPE_FILE, read_table, tokenizer_path
from tests.compare import rows
from tests.llm.build import documents, get_physical_plan, prose, table

TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "d",
    " ",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "a",
    "é",
    "中",
    "😀",
    "՘",
    "1",
    "-",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def compiled() -> CompiledTokenizer:
    return CompiledTokenizer(
        json.loads(Path(tokenizer_path(BYTE_BPE_FILE)).read_bytes())
    )


def reference_bpe_merge(
    tokens: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in merges:
        position = 0
        while position < len(tokens):
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [merged]
            position += 1
    return tokens


@pytest.mark.parametrize(
    "few_words", [0, FEW_WORDS, 10_000], ids=["together", "the last alone", "all alone"]
)
@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_for_random_merges(seed, few_words, monkeypatch):
    monkeypatch.setattr("cellarbook.llm.automaton.FEW_WORDS", few_words)
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    words = [word for length in range(1, 10) for word in product((0, 1), repeat=length)]
    word_bytes = [b"".join(vocab[token] for token in word) for word in words]
    automaton = TokenAutomaton(vocab, [0, 1], merges)
    token_ids = automaton.encode(pa.array(word_bytes))
    assert token_ids.to_pylist() == [
        reference_bpe_merge(list(word), merges) for word in words
    ]
    assert automaton.decode(token_ids).to_pylist() == word_bytes


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_encoding_matches_library_and_round_trips(compiled, library, texts):
    token_ids = compiled.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert compiled.decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize("alphabet", ["a", "\n", "-", "acgt", "0123456789"])
def test_encodes_very_long_unsplittable_word(compiled, library, alphabet):
    texts = [prose(1), "".join(random.Random(1).choices(alphabet, k=200_001)), prose(2)]
    assert compiled.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_handles_null_empty_duplicate_and_very_long_texts(spark, library):
    texts = [
        None,
        "",
        "it's",
        "it's",
        "-" * 1001 + "a" * 3000 + " " * 100_000,
        prose(1, 1000) * 400,
    ]
    codec = BytePairCodec(spark, tokenizer_path(BYTE_BPE_FILE))
    docs = documents(spark, texts, ["token_ids"])
    result = docs.withColumn("token_ids", codec.encode("text")).withColumn(
        "decoded", codec.decode("token_ids")
    )
    assert rows(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert rows(documents(spark, []).select(codec.round_trip("text"))) == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    token_ids = [
        [64, 99_999, 50_256],
        library.encode("😀").ids[:1],
        [-1, None, 64],
        None,
    ]
    encoded = table(spark, "number int, ids array<int>", list(enumerate(token_ids)))
    decoded = encoded.select(
        "number", BytePairCodec(spark, tokenizer_path(BYTE_BPE_FILE)).decode("ids")
    )
    assert rows(decoded) == [
        (0, "a<|endoftext|>"),
        (1, library.decode(token_ids[1])),
        (2, "a"),
        (3, ""),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, tokenizer_path("word_bpe_49k.json"))


def test_sample_corpus_round_trips_in_one_python_pass_without_shuffle(
    spark, sample_dir, library
):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result = bpe_round_trip(spark, sample_dir)
    assert get_physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result)
    assert rows(result) == expected
