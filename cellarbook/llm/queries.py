"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.llm.batches import chunked_udf
from cellarbook.llm.bpe import BytePairCodec
from cellarbook.llm.decontamination import mark_contamination
from cellarbook.llm.extraction import extract_main_text, fit_token_weights
from cellarbook.llm.language import fit_language_model, identify_language
from cellarbook.llm.quality import fit_text_classifier, score_quality
from cellarbook.llm.search import PivotIndex, quantize
from cellarbook.llm.sharding import assign_shards, shard_for_key
from cellarbook.llm.simhash import find_near_duplicate_groups
from cellarbook.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_table,
    tokenizer_path,
)
from cellarbook.llm.token_counts import UnigramVocabulary, count_tokens
from cellarbook.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 16


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    coded = BytePairCodec(spark, tokenizer_path(BYTE_BPE_FILE)).round_trip("text")
    digests = chunked_udf(
        spark,
        _compute_digests,
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )(coded)
    return (
        read_table(spark, sf_dir, "documents")
        .select("doc_id", digests.alias("coded"))
        .select("doc_id", "coded.*")
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matching items and spans."""
    annotated = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return annotated.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "nvl(array_max(matches.coverage), 0) AS coverage",
        "matches",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantizing vectors in steps of 1/256."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return PivotIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pre-token and token counts, with its language and source for token budgeting."""
    vocabulary = UnigramVocabulary.from_sentencepiece(tokenizer_path(PIECE_MODEL_FILE))
    token_counts = count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "lang", "source", "n_pretokens", "n_tokens")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page, and the deciding rule. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, sf_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so `source` serves as the host and `lang` as the path."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(
        docs,
        fit_text_classifier(docs, read_table(spark, sf_dir, "labels")),
        "source",
        "lang",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among `NUM_SHARDS` equally weighted shards, and its shard after adding one."""
    content_expr = "nvl(binary(string(text)), X'')"
    doc_sizes = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id",
        f"bigint(length({content_expr})) + 1 AS size",
        f"crc32({content_expr}) AS text_crc32",
        "'key' AS law",
    )
    assignments = assign_shards(doc_sizes, "doc_id", [1] * NUM_SHARDS)
    return assignments.withColumn(
        "grown_shard", shard_for_key("doc_id", [1] * (NUM_SHARDS + 1))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 = 2")
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from the pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _compute_digests(coded: pa.StructArray) -> pa.Array:
    token_ids = [
        ids.values.to_numpy().astype("<u4") for ids in coded.field("token_ids")
    ]
    columns = {
        "n_tokens": np.array([len(ids) for ids in token_ids], np.int64),
        "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in token_ids],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest()
            for text in coded.field("decoded").to_pylist()
        ],
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
