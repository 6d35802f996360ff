"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training sums each task's n-gram counts per language. The model is a single matrix of log-probabilities,
whose size does not depend on the corpus size. It is broadcast, so texts are scored without a shuffle.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.batches import (
    to_code_points,
    sanitize_text,
    ship_package,
    chunked_udf,
    chunk_slices,
)
from cellarbook.session import materialize_counting

UNDETERMINED = "und"

LONGEST_NGRAM, BUCKET_BITS = 4, 17
NUM_BUCKETS = 2**BUCKET_BITS

# With this many languages the matrix takes 128 MB.
MAX_LANGUAGES = 256

# Total n-gram pseudo-count added to each language, following the pooled distribution of all languages.
SMOOTHING = 5000

# An extra bucket for n-grams that cross a text boundary. During training it holds the number of texts.
_RESERVED_BUCKET = NUM_BUCKETS
_END_OF_TEXT, _SPACE = 0, ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_POSITIONS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: the sorted `languages`, each with a log prior and a row of n-gram log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @cached_property
    def _is_foreign(self) -> np.ndarray:
        """Mask of the buckets that are less likely in every language than under a uniform distribution."""
        return (self.log_probabilities < -math.log(NUM_BUCKETS)).all(axis=0)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text."""
        code_points, letter_counts = _normalize_texts(texts.to_pylist())
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_scores = np.tile(self.log_priors[:, None], len(texts))
            known_letter_counts = letter_counts.copy()
            for rows, offsets, buckets in _iter_ngram_chunks(code_points):
                known_letter_counts[rows] -= np.add.reduceat(
                    self._is_foreign.take(buckets[0]), offsets, dtype=np.int64
                )
                for language_scores, weights in zip(log_scores, self.log_probabilities):
                    language_scores[rows] += np.add.reduceat(
                        weights.take(buckets).sum(axis=0), offsets, dtype=float
                    )
            predictions[letter_counts > 0] = np.array(self.languages, object)[
                log_scores.argmax(axis=0)
            ][letter_counts > 0]
            posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
            scores = posterior * known_letter_counts.clip(0) / letter_counts.clip(1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    examples: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train on every row that has a label and at least one letter in its text. Rows are not deduplicated."""
    labelled = examples.select(
        F.col(label_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    ship_package(examples.sparkSession.sparkContext)
    partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams, "lang string, bucket int, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    counts_table, language_count = materialize_counting(
        total_counts, f"bucket = {_RESERVED_BUCKET}"
    )
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds {language_count} languages, and a model at most {MAX_LANGUAGES}"
        )

    arrow_counts = counts_table.toArrow()
    languages = sorted(arrow_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), NUM_BUCKETS + 1))
    language_indices = pc.index_in(
        arrow_counts["lang"], pa.array(languages, arrow_counts["lang"].type)
    )
    counts[language_indices.to_numpy(), arrow_counts["bucket"].to_numpy()] = (
        arrow_counts["count"].to_numpy()
    )
    ngram_counts = counts[:, :_RESERVED_BUCKET]
    text_counts = counts[:, _RESERVED_BUCKET]
    background = ngram_counts.sum(axis=0) + 1
    smoothed = ngram_counts + SMOOTHING * background / background.sum()
    weights = np.pad(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), ((0, 0), (0, 1))
    )
    return LanguageModel(
        tuple(languages),
        np.log(text_counts / max(text_counts.sum(), 1)),
        weights.astype(np.float32),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score` columns, replacing any existing columns with those names.

    The score is the language's posterior times the fraction of the text's letters that are common in at least
    one known language. The posterior alone would be close to 1 even for a script not seen in training.

    Each text is scored independently and in full, and ties are broken by language name. A text that
    is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    """
    prediction = _predict_language(docs.sparkSession, model, text_column)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    allowed_languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, predicted to be in `allowed_languages` with a score of at least `min_score`.

    Defaults to all known languages. Undetermined texts are dropped, but a model with no languages keeps every row.
    """
    if not model.languages:
        return docs
    prediction = _predict_language(docs.sparkSession, model, text_column)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if allowed_languages is None else allowed_languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(
    spark: SparkSession, model: LanguageModel, text_column: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = chunked_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict_udf(sanitize_text(text_column))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps letters to lowercase and all other code points to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    table = np.full(len(characters), _SPACE, np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _normalize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to single-spaced lowercase words. Return the concatenated code points and per-text letter counts."""
    code_points = _build_lowercase_table().take(
        to_code_points("".join(f" {text} ." for text in texts))
    )
    code_points[np.cumsum([len(text) + 3 for text in texts]) - 1] = _END_OF_TEXT
    is_space = code_points == _SPACE
    code_points = code_points[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    offsets = np.append(0, np.flatnonzero(code_points == _END_OF_TEXT)[:-1] + 1)
    return code_points, np.add.reduceat(code_points > _SPACE, offsets, dtype=np.int64)


def _iter_ngram_chunks(
    code_points: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the sparse n-gram count matrix in chunks of (slice of texts, their start offsets, hash buckets).

    The bucket array has one row per n-gram length and one column per position. A long text spans multiple chunks.
    """
    padded = np.pad(code_points, (0, LONGEST_NGRAM))
    first_text = 0
    for chunk_start in range(0, len(code_points), _POSITIONS_PER_CHUNK):
        size = min(_POSITIONS_PER_CHUNK, len(code_points) - chunk_start)
        buckets = np.empty((LONGEST_NGRAM, size), np.intp)
        hashes = np.zeros(size, np.uint32)
        crosses_boundary = np.zeros(size, bool)
        for shift, row in enumerate(buckets):
            last_chars = padded[chunk_start + shift : chunk_start + shift + size]
            hashes = ((hashes ^ hashes >> 15) + last_chars) * _HASH_MULTIPLIER
            crosses_boundary |= last_chars == _END_OF_TEXT
            row[:] = hashes >> 32 - BUCKET_BITS
            row[crosses_boundary] = _RESERVED_BUCKET
        text_ends = (
            np.flatnonzero(
                code_points[chunk_start : chunk_start + size] == _END_OF_TEXT
            )
            + 1
        )
        offsets = np.append(0, text_ends[text_ends < size])
        yield slice(first_text, first_text + len(offsets)), offsets, buckets
        first_text += len(text_ends)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_BUCKETS + 1, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in chunk_slices(texts):
                code_points, letter_counts = _normalize_texts(texts[rows].to_pylist())
                counts[language][_RESERVED_BUCKET] += np.count_nonzero(letter_counts)
                for _, _, buckets in _iter_ngram_chunks(code_points):
                    counts[language][:_RESERVED_BUCKET] += np.bincount(
                        buckets.ravel(), minlength=NUM_BUCKETS
                    )[:_RESERVED_BUCKET]
            if len(counts) >= MAX_LANGUAGES:
                yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts:
        language, bucket_counts = counts.popitem()
        if bucket_counts[_RESERVED_BUCKET]:
            buckets = np.flatnonzero(bucket_counts).astype(np.int32)
            yield pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]],
                ["lang", "bucket", "count"],
            )
