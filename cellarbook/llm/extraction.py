"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Words get positive scores and tags negative ones, based on how often similar tokens were content on labelled
pages. A linear scan then finds the span of a page with the highest total score. The method follows Pasternack
and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (2009).
"""

from __future__ import annotations

from collections import ChainMap, Counter
from collections.abc import Container, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.llm.batches import (
    sanitize_text,
    ship_package,
    chunked_udf,
    chunk_slices,
)
from cellarbook.llm.markup import (
    HEADING_TAGS,
    INLINE_TAGS,
    LINK_WORD,
    WORD,
    Token,
    tokenize_page,
)
from cellarbook.operators.relational import hot_keys, salted_lookup
from cellarbook.session import release_materialized, materialize

# Broadcast this many of the most frequent token counts. The rest are joined to the pages that need them.
MAX_BROADCAST_COUNTS = 100_000

# Text formatting tags. Any tag inside an article is treated the same way; all others are layout tags.
TEXT_TAGS = (
    INLINE_TAGS | HEADING_TAGS | {"p", "br", "blockquote", "pre", "ul", "ol", "li"}
)

# Prior probability that a word, link word, text tag or layout tag is content.
PRIOR_WORD = 0.9
PRIOR_LINK_WORD = 0.05
PRIOR_TEXT_TAG = 0.97
PRIOR_LAYOUT_TAG = 0.2

# Pseudo-count that smooths a rare context's content probability toward that of a broader context.
PRIOR_TOKENS = 5

# Cost of a tag that is never content, relative to a word that always is, and the minimum weight of any token.
TAG_COST, LEAST_WEIGHT = 4.0, 0.001

# Besides its container, a token is counted globally and by whether it is inside or outside a marked-up article.
_ANYWHERE = "*"
_INSIDE = "*inside"
_OUTSIDE = "*outside"

_COUNTS_SCHEMA = pa.schema(
    [
        ("kind", pa.string()),
        ("context", pa.string()),
        ("content", pa.int64()),
        ("seen", pa.int64()),
    ]
)


@dataclass(frozen=True)
class TokenWeights:
    """Content counts and total counts, keyed by token kind and context."""

    tallies: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def scores(self, tokens: list[Token]) -> Iterator[float]:
        """Yield each token's score: the sum of its positive word weights, or a negative weight for a tag."""
        has_article = _has_article_markup(tokens)
        for token in tokens:
            content_prob = _content_prior(token)
            for context in _token_contexts(token, has_article):
                content_count, total_count = self.tallies.get(
                    (token.kind, context), (0, 0)
                )
                content_prob = (content_count + PRIOR_TOKENS * content_prob) / (
                    total_count + PRIOR_TOKENS
                )
            if token.kind in (WORD, LINK_WORD):
                yield _token_size(token) * max(content_prob, LEAST_WEIGHT)
            else:
                yield -max(TAG_COST * (1 - content_prob), LEAST_WEIGHT)

    def main_text(self, page: str) -> str:
        """Return the text blocks that overlap the page's highest-scoring span, one per line."""
        tokens = tokenize_page(page)
        start, stop = _find_best_block_span(tokens, self.scores(tokens))
        runs = groupby(tokens[start:stop], key=lambda token: token.ends_block)
        blocks = (
            " ".join("".join(token.text for token in run).split()) for _, run in runs
        )
        return "\n".join(block for block in blocks if block)


@dataclass(frozen=True)
class FittedWeights:
    """A corpus's token counts: the full `table`, a local copy of the `common` ones, and whether there are more."""

    table: DataFrame
    common: Mapping[tuple[str, str], tuple[int, int]]
    has_rare: bool

    def main_text(self, page: str) -> str:
        """Extract one page's main text. This may scan the table, so use `extract_main_text` for many pages."""
        keys = _find_missing_keys(page, self.common) if self.has_rare else []
        rare_counts = (
            self.table.filter(F.col("key").isin(keys)).select("tally.*").collect()
            if keys
            else []
        )
        return TokenWeights(
            ChainMap(_index_counts_by_key(rare_counts), self.common)
        ).main_text(page)


def fit_token_weights(
    pages: DataFrame,
    html_column: str = "html",
    label_column: str | None = None,
    broadcast_tallies: int = MAX_BROADCAST_COUNTS,
) -> FittedWeights:
    """Count the tokens of every labelled page. All counts are kept: `broadcast_tallies` only affects the query plan.

    A page's label is its main text in `label_column`, falling back to its own `article` or `main`
    element. Other pages are pseudo-labelled with their highest-scoring span under the priors. Pseudo-labels
    are counted separately and apply only to pages without article markup, and true labels take precedence.
    """
    label = sanitize_text(label_column) if label_column else F.lit("")
    ship_package(pages.sparkSession.sparkContext)
    labelled = pages.select(
        sanitize_text(html_column).alias("html"), label.alias("label")
    )
    partial_counts = labelled.mapInArrow(
        _count_token_labels, "kind string, context string, content bigint, seen bigint"
    )
    total_counts = partial_counts.groupBy("kind", "context").agg(
        F.sum("content").alias("content"), F.sum("seen").alias("seen")
    )
    # Token kinds never contain a space, so the concatenated keys are unique.
    counts_table = materialize(
        total_counts.select(
            F.concat_ws(" ", "kind", "context").alias("key"),
            F.struct("*").alias("tally"),
        )
    )
    top_counts = (
        counts_table.select("tally.*")
        .orderBy(F.desc("seen"), "kind", "context")
        .take(broadcast_tallies + 1)
    )
    return FittedWeights(
        counts_table,
        _index_counts_by_key(top_counts[:broadcast_tallies]),
        len(top_counts) > broadcast_tallies,
    )


def extract_main_text(
    pages: DataFrame, weights: FittedWeights, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main text, replacing any existing column of that name.

    Scripts, styles and boilerplate (menus, headers, footers, sidebars, notices, adverts, forms and
    comments) are excluded, even inside the highest-scoring span. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined with newlines. Each page is processed independently
    and in full. Ties go to the earliest span, and a page that is null or has no words gives ''.
    """
    broadcast_counts = pages.sparkSession.sparkContext.broadcast(weights.common)

    def extract_page(html: str, rare: list[dict] | None = None) -> str:
        counts = (
            ChainMap(
                _index_counts_by_key(map(dict.values, rare)), broadcast_counts.value
            )
            if rare
            else broadcast_counts.value
        )
        return TokenWeights(counts).main_text(html)

    def extract_batch(batch: pa.StructArray) -> pa.Array:
        chunks = (batch[rows].to_pylist() for rows in chunk_slices(batch.field("html")))
        return pa.concat_arrays(
            [
                pa.array([extract_page(**page) for page in chunk], pa.string())
                for chunk in chunks
            ]
        )

    extract_udf = chunked_udf(pages.sparkSession, extract_batch, "string")
    markup = sanitize_text(html_column).alias("html")
    if not weights.has_rare:
        return pages.withColumn("text", extract_udf(F.struct(markup)))
    pages_with_counts = _with_rare_counts(
        pages, html_column, weights.table, broadcast_counts
    )
    return pages_with_counts.withColumn(
        "text", extract_udf(F.struct(markup, F.col("_rare").alias("rare")))
    ).drop("_rare")


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and stop of the first maximum-sum subarray, which is empty if no score is positive."""
    best_span = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span, best_total = (start, index + 1), total
    return best_span


def _with_rare_counts(
    pages: DataFrame,
    html_column: str,
    counts_table: DataFrame,
    broadcast_counts: Broadcast,
) -> DataFrame:
    """Add `_rare`: the counts a page needs that were not broadcast, or null if the table has none.

    The join key is a hash of the HTML, so pages do not need an id.
    """

    def list_missing_keys(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_missing_keys(page, broadcast_counts.value)
                for page in markup.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    digest = F.unhex(F.sha2(sanitize_text(html_column), 256))
    keys = chunked_udf(pages.sparkSession, list_missing_keys, "array<string>")(
        sanitize_text(html_column)
    )
    page_keys = materialize(pages.select(digest.alias("_page"), keys.alias("keys")))
    matched_counts = salted_lookup(
        page_keys.select("_page", F.explode("keys").alias("key")),
        counts_table,
        "key",
        "inner",
    )
    counts_by_page = materialize(
        matched_counts.groupBy("_page").agg(F.collect_set("tally").alias("_rare"))
    )
    hot_digests = hot_keys(page_keys, "_page")
    release_materialized(page_keys)
    return salted_lookup(
        pages.withColumn("_page", digest), counts_by_page, "_page", hot=hot_digests
    ).drop("_page")


def _find_missing_keys(page: str, known_keys: Container[tuple[str, str]]) -> list[str]:
    """Return the distinct lookup keys needed to score a page, excluding those in `known_keys`."""
    tokens = tokenize_page(page)
    has_article = _has_article_markup(tokens)
    required_keys = {
        (token.kind, context)
        for token in tokens
        for context in _token_contexts(token, has_article)
        if context
    }
    return sorted(" ".join(key) for key in required_keys if key not in known_keys)


def _index_counts_by_key(
    rows: Iterable[Iterable],
) -> dict[tuple[str, str], tuple[int, int]]:
    return {
        (kind, context): (content_count, total_count)
        for kind, context, content_count, total_count in rows
    }


def _find_best_block_span(
    tokens: list[Token], scores: Iterable[float]
) -> tuple[int, int]:
    """Return the span from `find_max_subarray`, expanded to the enclosing block boundaries."""
    start, stop = find_max_subarray(scores)
    while 0 < start < stop and not tokens[start].ends_block:
        start -= 1
    while start < stop < len(tokens) and not tokens[stop - 1].ends_block:
        stop += 1
    return start, stop


def _token_size(token: Token) -> int:
    return len(token.text.split()) if token.text else 1


def _content_prior(token: Token) -> float:
    if token.kind in (WORD, LINK_WORD):
        return PRIOR_WORD if token.kind == WORD else PRIOR_LINK_WORD
    return (
        PRIOR_TEXT_TAG
        if token.in_article or token.kind in TEXT_TAGS
        else PRIOR_LAYOUT_TAG
    )


def _token_contexts(token: Token, has_article: bool) -> tuple[str, str, str]:
    """Return the contexts used to score a token, from broadest to most specific."""
    return (
        _ANYWHERE,
        _article_context(token) if has_article else _inferred_context(token),
        token.container,
    )


def _article_context(token: Token) -> str:
    return _INSIDE if token.in_article else _OUTSIDE


def _inferred_context(token: Token) -> str:
    return token.container and f"?{token.container}"


def _has_article_markup(tokens: list[Token]) -> bool:
    """Check for a marked-up article with an `h1` or over a fifth of the non-link text, which rules out teasers."""
    if any(token.in_article and token.kind == "h1" for token in tokens):
        return True
    runs = [
        token for token in tokens if token.kind == WORD and not token.text.isspace()
    ]
    return 5 * sum(len(run.text) for run in runs if run.in_article) > sum(
        len(run.text) for run in runs
    )


def _label_tokens(
    page: str, label: str
) -> Iterator[tuple[Token, tuple[str, ...], bool]]:
    """Yield each token of a page, the contexts to count it under, and whether it is content."""
    tokens = tokenize_page(page)
    has_article = _has_article_markup(tokens)
    if has_article and not label:
        yield from (
            (
                token,
                (_ANYWHERE, _article_context(token), token.container),
                token.in_article,
            )
            for token in tokens
        )
        return
    start, stop = _find_best_block_span(
        tokens,
        (
            _score_label_agreement(tokens, label)
            if label
            else TokenWeights().scores(tokens)
        ),
    )
    for index, token in enumerate(tokens):
        contexts = (
            (_ANYWHERE, _article_context(token) if has_article else "", token.container)
            if label
            else (_inferred_context(token),)
        )
        yield token, contexts, start <= index < stop


def _score_label_agreement(tokens: list[Token], label: str) -> Iterator[int]:
    """Score each token by its word count, negated if its text does not appear in the label."""
    normalized_label = " ".join(label.split())
    token_words = (token.text.split() for token in tokens)
    return (
        len(words) if " ".join(words) in normalized_label else -len(words)
        for words in token_words
    )


def _count_token_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_counts, total_counts = Counter(), Counter()
        for rows in chunk_slices(batch["html"]):
            for page, label in zip(
                batch["html"][rows].to_pylist(), batch["label"][rows].to_pylist()
            ):
                for token, contexts, is_content in _label_tokens(page, label):
                    size = _token_size(token)
                    for context in filter(None, contexts):
                        total_counts[token.kind, context] += size
                        content_counts[token.kind, context] += size * is_content
        key_columns = [
            [kind for kind, _ in total_counts],
            [context for _, context in total_counts],
        ]
        yield pa.record_batch(
            [
                *key_columns,
                [content_counts[key] for key in total_counts],
                list(total_counts.values()),
            ],
            schema=_COUNTS_SCHEMA,
        )
