"""Byte-level BPE encoding and decoding using a compiled `TokenAutomaton`.

The automaton's size depends only on the vocabulary, so it is broadcast and texts are never shuffled.
Each task splits its texts into words and deduplicates them before running the automaton.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession

from cellarbook.llm.automaton import TokenAutomaton
from cellarbook.llm.batches import (
    as_column,
    to_code_points,
    split_bytes,
    flatten_bytes,
    sanitize_text,
    chunked_udf,
)

# Contraction suffixes, each of which forms one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Vocabulary files map these bytes to the same code point, and the rest to consecutive ones from U+0100.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# There are no letters, numbers or whitespace beyond the first four Unicode planes.
_CLASSIFIED_CODE_POINTS = 0x40000


class BytePairCodec:
    """Column functions that match the `tokenizers` library for the byte-level BPE file at `path`.

    No tokens are added, there is no padding or truncation, and special tokens in the text are recognized.
    Each row is processed independently regardless of length, and null is treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._tokenizer = spark.sparkContext.broadcast(
            _compile_tokenizer(Path(path).read_text(encoding="utf-8"))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids."""
        tokenizer = self._tokenizer
        return chunked_udf(
            self._spark, lambda texts: tokenizer.value.encode(texts), "array<int>"
        )(sanitize_text(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        tokenizer = self._tokenizer
        ids = as_column(token_ids).cast("array<int>")
        return chunked_udf(
            self._spark, lambda id_lists: tokenizer.value.decode(id_lists), "string"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `token_ids` and the `decoded` text."""
        tokenizer = self._tokenizer

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = tokenizer.value.encode(texts)
            return pa.StructArray.from_arrays(
                [token_ids, tokenizer.value.decode(token_ids)], ["token_ids", "decoded"]
            )

        return chunked_udf(
            self._spark, encode_and_decode, "token_ids array<int>, decoded string"
        )(sanitize_text(text))


class CompiledTokenizer:
    """An executor-side batch encoder and decoder, built from a parsed tokenizer file."""

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        unprintable = sorted(set(range(0x100)) - set(_PRINTABLE))
        byte_decoder = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
            enumerate(unprintable, 0x100)
        )
        labels = {
            token: name.translate(byte_decoder).encode("latin-1", "ignore")
            for name, token in vocabulary.items()
        }
        labels |= special_tokens

        base_tokens = [
            *(vocabulary[chr(code_point)] for code_point in byte_decoder),
            *special_tokens,
        ]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        known_tokens = set(base_tokens)
        for left, right, merged in merges:
            if (
                merged in known_tokens
                or left not in known_tokens
                or right not in known_tokens
            ):
                raise ValueError(
                    "every merge must make a new token from tokens that were made before"
                )
            known_tokens.add(merged)

        self._automaton = TokenAutomaton(
            [labels.get(token, b"") for token in range(max(labels) + 1)],
            base_tokens,
            merges,
        )
        longest_first = sorted(
            (content.decode() for content in special_tokens.values()),
            key=len,
            reverse=True,
        )
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._classes = _character_classes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(texts)
        starts = self._word_starts(data, offsets)
        words = split_bytes(data, starts).dictionary_encode()
        word_tokens = self._automaton.encode(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(np.searchsorted(starts, offsets)),
            word_tokens.values,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        byte_strings = self._automaton.decode(token_ids).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in byte_strings], pa.string()
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize `data`, returning the byte offset of each word's start and of the last word's end.

        A word is a special token, a contraction, or a run of letters, numbers, whitespace or other
        characters. The last whitespace character before a word is split off, and joins it if it is a space.
        """
        text = data.tobytes().decode()
        code_points = to_code_points(text)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        text_bounds = np.searchsorted(byte_offsets, offsets).tolist()
        text_spans = pairwise(text_bounds) if self._special else ()
        special_spans = [
            match.span()
            for start, end in text_spans
            for match in self._special.finditer(text, start, end)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[
            [*text_bounds, *(bound for span in special_spans for bound in span)]
        ] = True

        char_classes = self._classes.take(code_points, mode="clip")
        is_start = is_boundary.copy()
        class_changes = (char_classes[:-1] != char_classes[1:]) & ~is_boundary[1:-1]
        is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        is_start[:-2] |= class_changes & (char_classes[:-1] == _SPACE)

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            candidates = apostrophes
            for distance, letter in enumerate(suffix, 1):
                candidates = candidates[~is_boundary[candidates + distance]]
                candidates = candidates[
                    code_points[candidates + distance] == ord(letter)
                ]
            is_start[candidates + 1], is_start[candidates + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return byte_offsets.take(np.flatnonzero(is_start))


@cache
def _compile_tokenizer(content: str) -> CompiledTokenizer:
    return CompiledTokenizer(json.loads(content))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    )
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix, suffix, dropout or stripping"
        )


@cache
def _character_classes() -> np.ndarray:
    """Classify each code point using the Unicode version of `tokenizers`, which differs from Python's."""
    classes = np.full(_CLASSIFIED_CODE_POINTS, _OTHER, np.uint8)
    characters = "".join(
        map(chr, (*range(0xD800), *range(0xE000, _CLASSIFIED_CODE_POINTS)))
    )
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        runs = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(exclude_pattern), "removed"
        ).pre_tokenize_str(characters)
        classes[to_code_points("".join(run for run, _ in runs))] = char_class
    return classes
