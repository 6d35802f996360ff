"""Corpus pipeline: filter documents by language and quality, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the directory containing the other tables.
Its output is materialized before the next stage starts, so losing an executor only recomputes part of one stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.bpe import BytePairCodec
from cellarbook.llm.decontamination import drop_contaminated
from cellarbook.llm.language import fit_language_model, filter_by_language
from cellarbook.llm.quality import fit_text_classifier, filter_by_quality
from cellarbook.llm.simhash import drop_near_duplicates
from cellarbook.llm.tables import BYTE_BPE_FILE, read_table, tokenizer_path
from cellarbook.session import get_session, materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to be in one of the languages labelled in `docs`.

    Texts that are null, empty or contain no letters are dropped. If no document has a language, all are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep likely high-quality documents, based on their text and on others with the same source and language.

    Null and blank texts are dropped. If no document has a label, all remaining documents are kept.
    """
    return filter_by_quality(
        docs,
        fit_text_classifier(docs, read_table(spark, sf_dir, "labels")),
        "source",
        "lang",
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and decoded `text`. Null text yields no tokens and an empty string."""
    round_trip = BytePairCodec(spark, tokenizer_path(BYTE_BPE_FILE)).round_trip("text")
    return docs.select("doc_id", "lang", "source", round_trip.alias("coded")).select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.decoded").alias("text"),
        "coded.token_ids",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
    )


STAGES = [
    ("language_id", known_languages),
    ("quality_classifier", good_quality),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` in order to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and encode a corpus.")
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out", help="a new folder for the encoded documents, as Parquet"
    )
    options = parser.parse_args()
    run(get_session(), options.corpus).write.parquet(options.out)
