"""Item type classification from product titles."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.numbers import sum_columns
from cellarbook.functions.text import strip_whitespace, words
from cellarbook.functions.wine import is_wine
from cellarbook.operators.relational import lookup, salted_lookup
from cellarbook.session import materialize


def predict_item_types(
    lines: DataFrame, cutoff: datetime, smoothing: float = 0.1
) -> DataFrame:
    """Predict the item type of each distinct title, training on labeled lines dated before `cutoff`.

    A title seen in training, ignoring case and surrounding whitespace, gets its most frequent type.
    Unseen titles are classified from their in-vocabulary words by naive Bayes with uniform priors,
    falling back to the majority class if every word is out of vocabulary.
    """
    label = F.when(
        (F.col("item_type") != "") & (F.col("paid_at") < cutoff), F.col("item_type")
    )
    title_counts = lines.filter("product_title != ''").groupBy(
        "product_title", label.alias("label")
    )
    title_counts = title_counts.agg(
        F.count("*").alias("line_count"),
        F.expr("count_if(item_type = '') AS untyped_lines"),
    )
    title_counts = materialize(
        title_counts.withColumn("name", F.lower(strip_whitespace("product_title")))
    )
    training = title_counts.filter("label IS NOT NULL")

    def argmax_label(score: Column) -> Column:
        return F.min_by("label", F.struct(-score, "label"))

    most_frequent = argmax_label(F.col("line_count"))
    label_counts = training.groupBy("name", "label").agg(*sum_columns("line_count"))
    seen_labels = label_counts.groupBy("name").agg(most_frequent.alias("seen_as"))
    majority_label = (
        training.groupBy("label")
        .agg(*sum_columns("line_count"))
        .agg(most_frequent)
        .scalar()
    )

    word_counts = materialize(
        _explode_words(training)
        .groupBy("word", "label")
        .agg(*sum_columns("line_count"))
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    unseen_log_prob = F.log(
        smoothing / (F.col("line_count") + smoothing * vocab_size)
    ).alias("unseen_word")
    label_stats = (
        word_counts.groupBy("label")
        .agg(*sum_columns("line_count"))
        .select("label", unseen_log_prob)
    )

    # The log-likelihood is a baseline with all words unseen, plus a gain for each word seen with the type.
    # Only the gains need rows, so a title is joined only to the types it shares a word with.
    unseen_names = (
        title_counts.groupBy("name")
        .agg(F.count("label").alias("labels"))
        .filter("labels = 0")
    )
    matches = known_words(unseen_names.select("name"), word_counts)
    gains = matches.groupBy("name", "label").agg(
        F.sum(F.log1p(F.col("line_count") / smoothing)).alias("gain")
    )
    known_word_counts = matches.groupBy("name").agg(
        F.count_distinct("word").alias("known_words")
    )
    log_likelihood = F.round(F.expr("gain + known_words * unseen_word"), 9)
    predictions = (
        lookup(gains, label_stats, ["label"], "inner")
        .join(known_word_counts, "name")
        .groupBy("name")
    )
    predictions = predictions.agg(argmax_label(log_likelihood).alias("reads_as"))

    titles = title_counts.groupBy("product_title", "name").agg(
        *sum_columns("line_count", "untyped_lines")
    )
    return lookup(lookup(titles, seen_labels, ["name"]), predictions, ["name"]).select(
        "product_title",
        "line_count",
        "untyped_lines",
        is_wine("product_title").alias("is_wine"),
        F.coalesce("seen_as", "reads_as", majority_label).alias("predicted_type"),
    )


def known_words(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Join each `word` of each `name` to its counts per type, salting the join to handle skew from common words."""
    return salted_lookup(_explode_words(names), word_counts, "word", "inner")


def _explode_words(names: DataFrame) -> DataFrame:
    return names.withColumn("word", F.explode(words("name")))
