"""Document quality scoring with hierarchical empirical Bayes.

A classifier computes each text's evidence as a log-likelihood ratio. Its predicted probabilities are
then summed per host and path over the whole corpus. A host's rate of good documents is shrunk toward
the global rate, and a path's toward its host's, by an amount estimated from the variance of those rates.
The path's rate is the prior, which is updated with the document's own evidence.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import as_column, sanitize_text, chunked_udf
from cellarbook.llm.groups import join_salted, compute_salt, collect_salts
from cellarbook.operators.relational import lookup
from cellarbook.session import materialize

# Evidence is clipped to this magnitude, in nats. A text with no words gets the negative limit.
MAX_EVIDENCE = 15.0

# Minimum and maximum weight of a prior, as a pseudo-count of documents.
PRIOR_WEIGHTS = (2.0, 1e6)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    )
]
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')
_NUM_FEATURES = len(_BYTE_CLASSES) + 8

# Each feature's piecewise linear function has knots at these quantiles of the training data.
_KNOT_QUANTILES = (0.1, 0.5, 0.9)
_RIDGE, _NEWTON_STEPS = 1.0, 25


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on a piecewise linear basis of `extract_text_features`, offset by the base log-odds."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    base_log_odds: float

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's log-likelihood ratio of good to bad quality."""
        features = extract_text_features(texts)
        log_ratio = (_basis(features, self.knots, self.scales) * self.weights).sum(
            axis=1
        )
        return pa.array(
            np.where(features.any(axis=1), log_ratio, -math.inf).clip(
                -MAX_EVIDENCE, MAX_EVIDENCE
            )
        )


def fit_text_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TextClassifier:
    """Train on at most `max_examples` labelled documents, sampled by a hash of their `doc_id`.

    `labels` has a `doc_id` and a `quality` of 0 or 1; null labels are skipped. With no training
    examples, every text that contains a word gets zero evidence.
    """
    valid_labels = labels.filter("quality IS NOT NULL").selectExpr(
        "doc_id", "double(quality) AS quality"
    )
    sort_keys = (F.xxhash64("doc_id"), "quality")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    features_udf = chunked_udf(
        docs.sparkSession,
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = materialize(
        examples.select(
            "doc_id", "quality", features_udf(sanitize_text("text")).alias("features")
        )
    )
    sample = featurized.orderBy(*sort_keys, "features").limit(max_examples).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return _fit(features, sample["quality"].to_numpy())


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `host`, `path`, `evidence`, `prior`, the posterior `score` and a `keep` flag for each row.

    `path` identifies a section of a host, such as the first segment of a URL path. Priors are leave-one-out
    estimates from the other documents. A null host or path forms its own group, and rows are not deduplicated.
    A score equal to `threshold` is kept, and a null or blank text is always rejected.
    """
    evidence = chunked_udf(docs.sparkSession, classifier.evidence, "double")(
        sanitize_text("text")
    )
    site_columns = (
        as_column(column).cast("string").alias(name)
        for column, name in ((host, "host"), (path, "path"))
    )
    predictions = materialize(
        docs.select(
            "doc_id", *site_columns, evidence.alias("evidence"), compute_salt("doc_id")
        )
    )
    predictions = predictions.withColumn(
        "verdict", _logistic(F.col("evidence") + classifier.base_log_odds)
    )

    agg_exprs = (
        F.expr("count(*) AS n"),
        F.expr("sum(verdict) AS good"),
        F.expr("sum(verdict * verdict) AS squares"),
    )
    path_stats = materialize(
        predictions.groupBy("host", "path").agg(*agg_exprs, collect_salts())
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    site_stats = lookup(path_stats, host_stats, ["host"], "inner")
    global_rate, host_weight, path_weight = _estimate_hyperparameters(site_stats)

    def shrink_rate(
        sum_column: str, count_column: str, prior_rate: Column | float, weight: float
    ) -> Column:
        return (
            F.greatest(F.col(sum_column) - F.col("verdict"), F.lit(0))
            + weight * prior_rate
        ) / (F.col(count_column) - 1 + weight)

    prior = shrink_rate(
        "good",
        "n",
        shrink_rate("host_good", "host_n", global_rate, host_weight),
        path_weight,
    )
    unnormalized_posterior = F.col("prior") * F.exp("evidence")
    scored = join_salted(predictions, site_stats, ["host", "path"]).withColumn(
        "prior", F.least(prior, F.lit(1.0))
    )
    scored = scored.withColumn(
        "score",
        unnormalized_posterior / (unnormalized_posterior + (1 - F.col("prior"))),
    )
    keep = (F.col("score") >= threshold) & (F.col("evidence") > -MAX_EVIDENCE)
    return scored.select(
        "doc_id", "host", "path", "evidence", "prior", "score", keep.alias("keep")
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop all rows that share a `doc_id` with a row rejected by `score_quality`. Rows with a null id are kept."""
    rejected = (
        score_quality(docs, classifier, host, path, threshold)
        .filter("NOT keep")
        .select("doc_id")
    )
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of character, length and repetition features per text. Texts with no words get all zeros."""
    features = np.zeros((len(texts), _NUM_FEATURES))
    for row, text in zip(features, texts.cast(pa.large_binary()).to_pylist()):
        if words := text.split():
            lines = [line for line in map(bytes.strip, text.splitlines()) if line]
            byte_freqs = np.bincount(
                np.frombuffer(text, np.uint8), minlength=256
            ) / len(text)
            row[:] = (
                *(
                    math.sqrt(byte_freqs[byte_class].sum())
                    for byte_class in _BYTE_CLASSES
                ),
                math.log1p(len(words)),
                math.log(len(text) / len(words)),
                math.log(len(words) / len(lines)),
                math.log1p(len(set(words))) / math.log1p(len(words)),
                (len(set(pairwise(words))) + 1) / len(words),
                sum(map(operator.eq, words, words[1:])) / len(words),
                sum(map(len, set(lines))) / sum(map(len, lines)),
                sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
            )
    return features


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _basis(features: np.ndarray, knots: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept, the scaled features, and a hinge term for each feature and knot."""
    knot_offsets = (features - knots[:, None]) / scales
    return np.hstack(
        [
            np.ones((len(features), 1)),
            knot_offsets[len(knots) // 2],
            *np.maximum(knot_offsets, 0),
        ]
    )


def _fit(features: np.ndarray, labels: np.ndarray) -> TextClassifier:
    sample = features if len(features) else np.zeros((1, _NUM_FEATURES))
    knots = np.quantile(sample, _KNOT_QUANTILES, axis=0)
    scales = np.maximum(sample.std(axis=0), 0.01)
    basis = _basis(features, knots, scales)
    base_log_odds = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    weights = np.zeros(basis.shape[1])

    def loss(candidate: np.ndarray) -> float:
        log_odds = base_log_odds + basis @ candidate
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _RIDGE * candidate @ candidate / 2

    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((base_log_odds + basis @ weights) / 2)) / 2
        hessian = (basis.T * (probs * (1 - probs))) @ basis + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, basis.T @ (labels - probs) - _RIDGE * weights)
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
    return TextClassifier(knots, scales, weights, base_log_odds)


def _estimate_hyperparameters(site_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate of good documents and the weights (pseudo-counts) of the host and path priors.

    A nested ANOVA splits the variance of the predicted probabilities into within-path, between-path (within
    a host) and between-host components. A prior's weight is the ratio of within-path to between-group variance.
    """
    totals = site_stats.selectExpr(
        "sum(n)",
        "count(*)",
        "sum(n / host_n)",
        "sum(good)",
        "sum(squares)",
        "sum(good * good / n)",
        "sum(good * host_good / host_n)",
        "sum(double(n) * n)",
        "sum(double(n) * n / host_n)",
        "sum(double(n) * host_n)",
    ).first()
    (
        n_docs,
        n_paths,
        n_hosts,
        prob_sum,
        sum_sq,
        path_sum_sq,
        host_sum_sq,
        path_pairs,
        nested_pairs,
        host_pairs,
    ) = totals
    if not n_docs:
        return 0.5, *PRIOR_WEIGHTS

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares, 0) / divisor if divisor > 1e-6 else 0

    global_rate = (prob_sum + 1) / (n_docs + 2)
    within_var = (
        estimate_variance(sum_sq - path_sum_sq, n_docs - n_paths)
        if n_docs > n_paths
        else global_rate * (1 - global_rate)
    )
    path_var = estimate_variance(
        path_sum_sq - host_sum_sq - (n_paths - n_hosts) * within_var,
        n_docs - nested_pairs,
    )
    noise_sum_sq = (n_hosts - 1) * within_var + (
        nested_pairs - path_pairs / n_docs
    ) * path_var
    host_var = estimate_variance(
        host_sum_sq - prob_sum**2 / n_docs - noise_sum_sq, n_docs - host_pairs / n_docs
    )
    weights = [
        within_var / between_var if between_var else math.inf
        for between_var in (host_var, path_var)
    ]
    return global_rate, *np.clip(weights, *PRIOR_WEIGHTS).tolist()
