"""Detect benchmark items in documents with greedy string tiling, even when their passages are reordered.

The benchmark's seeds (n-grams of `min_match` words) are joined to each document's seeds: map-side if
the benchmark is small enough to broadcast, and otherwise with a distributed join that handles any size.
When the shared seeds could cover enough of an item, the longest common passage is repeatedly marked
as a non-overlapping tile. The fraction of the item covered by tiles determines whether it matches.
The tiling follows Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching".
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from cellarbook.llm.batches import sanitize_text, chunked_udf
from cellarbook.operators.relational import salted_lookup, apply_bloom_filter
from cellarbook.session import release_materialized, materialize

# Indexing this many characters of benchmark text takes about 200 MB. Larger benchmarks are never broadcast.
BLOCK_CHARACTERS = 32 * 2**20

# A seed is common if it occurs more often than this in the benchmark, e.g. boilerplate that opens every question.
_COMMON_SEED_THRESHOLD = 32

_WORD = re.compile(r"\w+")

# The id of out-of-vocabulary words, which appear in no benchmark item.
_UNKNOWN_WORD_ID = 0

# Odd base of the polynomial hashes, which are computed modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15

_TILE_TYPE = pa.struct(
    [("item_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())]
)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("coverage", pa.float64()),
            ("tiles", pa.list_(_TILE_TYPE)),
        ]
    )
)


class Tile(NamedTuple):
    """A shared passage: its starting word offsets in the item and the document, and its length in words."""

    item_word: int
    doc_word: int
    words: int


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    text_column: str = "text",
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add or replace a `matches` column listing the items that each text covers to at least `min_coverage`.

    `benchmark` has an integer `item_id` and a `text`. Words are lowercased runs of letters, digits and
    underscores. Each match holds an `item_id`, its `coverage` and its `tiles` of at least `min_match`
    words. Null or empty texts, items shorter than `min_match` and an empty benchmark produce no
    matches. Duplicate documents are each marked, and duplicate items count once.
    `block_characters` limits the benchmark text per index. It affects the query plan, not the result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile has at least one word, and the coverage is above 0 and at most 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    ).where("text != ''")
    no_matches = F.array().cast(from_arrow_type(_MATCHES_TYPE))
    if not (total_characters := items.agg(F.sum(F.length("text"))).first()[0]):
        return docs.withColumn("matches", no_matches)
    if total_characters <= block_characters:
        matches = _matches(
            docs.sparkSession,
            SeedIndex(items.collect(), min_match),
            min_coverage,
            text_column,
        )
        return docs.withColumn("matches", F.array_distinct(matches))
    # Use a hash of the text as the join key, so documents need no id column.
    keyed_docs = docs.withColumn(
        "_doc", F.unhex(F.sha2(sanitize_text(text_column), 256))
    )
    texts = keyed_docs.select("_doc", sanitize_text(text_column).alias("text"))
    joined = salted_lookup(
        keyed_docs,
        _find_matches_by_join(texts, items, min_match, min_coverage, block_characters),
        "_doc",
    )
    return joined.withColumn("matches", F.coalesce("_matches", no_matches)).drop(
        "_doc", "_matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which `mark_contamination` finds no match, preserving all columns."""
    packed = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    return (
        mark_contamination(packed, benchmark, min_match, min_coverage)
        .where("size(matches) = 0")
        .select("row.*")
    )


class SeedIndex:
    """An index over a block of benchmark items, stored as word ids with seed positions sorted by hash."""

    def __init__(self, items: Sequence[tuple[int | None, str]], min_match: int) -> None:
        self._min_match = min_match
        self._item_ids = [item_id for item_id, _ in items]
        self._numbers: dict[str, int] = {}
        get_or_assign_id = self._numbers.setdefault
        encoded_items = [
            [
                get_or_assign_id(word, len(self._numbers) + 1)
                for word in split_words(text)
            ]
            for _, text in items
        ]
        self._words = np.fromiter(chain.from_iterable(encoded_items), np.uint32)
        self._offsets = np.cumsum([0, *map(len, encoded_items)])

        starts = np.arange(len(self._words), dtype=np.int32)
        within_item = starts + min_match <= self._offsets[self._item_at(starts) + 1]
        self._seeds = _SortedSeeds(self._words, starts[within_item], min_match)

    def matches(
        self, text: str, min_coverage: float
    ) -> list[tuple[int | None, float, list[Tile]]]:
        """Return the id, coverage and tiles of each item that `text` covers to at least `min_coverage`."""
        word_ids = np.fromiter(
            map(self._numbers.get, split_words(text), repeat(_UNKNOWN_WORD_ID)),
            np.uint32,
        )
        if not (candidates := self._candidates(word_ids, min_coverage)):
            return []
        doc_seeds = _SortedSeeds(
            word_ids, np.arange(len(word_ids) - self._min_match + 1), self._min_match
        )
        matches = []
        for item_index in candidates:
            pattern = self._words[
                self._offsets[item_index] : self._offsets[item_index + 1]
            ]
            tiles = _find_tiles_at_positions(
                pattern, word_ids, doc_seeds.shared_with(pattern), self._min_match
            )
            if (
                coverage := sum(tile.words for tile in tiles) / len(pattern)
            ) >= min_coverage:
                matches.append((self._item_ids[item_index], coverage, tiles))
        return matches

    def _candidates(self, word_ids: np.ndarray, min_coverage: float) -> list[int]:
        """Return indices of items whose seed coverage, an upper bound on tile coverage, meets `min_coverage`."""
        if not len(covered_positions := self._seeds.shared_with(word_ids)):
            return []
        indices, counts = np.unique(
            self._item_at(covered_positions), return_counts=True
        )
        return indices[
            counts / (self._offsets[indices + 1] - self._offsets[indices])
            >= min_coverage
        ].tolist()

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1


def split_words(text: str) -> list[str]:
    """Split text into lowercase words, so that matching ignores case, punctuation and line breaks."""
    return _WORD.findall(text.lower())


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile two word id arrays, longest match first. Break ties by earliest position in `pattern`, then in `text`."""
    item = _UnmarkedWords(pattern)
    doc = _UnmarkedWords(text)
    tiles = []
    length = min(len(pattern), len(text))
    while (length := _longest_common_length(item, doc, min_match, length)) >= min_match:
        doc_starts, doc_hashes = doc.windows(length)
        item_starts, item_hashes = item.windows(length)
        is_shared = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[is_shared].tolist(), item_hashes[is_shared]
        ):
            item_span = slice(item_start, item_start + length)
            for doc_start in (
                doc_starts[doc_hashes == window_hash].tolist()
                if item.free[item_span].all()
                else ()
            ):
                doc_span = slice(doc_start, doc_start + length)
                if doc.free[doc_span].all() and np.array_equal(
                    pattern[item_span], text[doc_span]
                ):
                    item.free[item_span] = doc.free[doc_span] = False
                    tiles.append(Tile(item_start, doc_start, length))
                    break
        length = min(length - 1, int(item.free.sum()))
    return tiles


def _find_tiles_at_positions(
    pattern: np.ndarray, text: np.ndarray, positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Run `greedy_tiles` on the sorted `positions` of `text`, which must include all shared passages.

    Searching only those words avoids rescanning a document for every item when it quotes a whole benchmark.
    """
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    excerpt = np.insert(text[positions], gaps, _UNKNOWN_WORD_ID)
    doc_positions = np.insert(positions, gaps, -1)
    return [
        tile._replace(doc_word=int(doc_positions[tile.doc_word]))
        for tile in greedy_tiles(pattern, excerpt, min_match)
    ]


class _SortedSeeds:
    """The n-grams of `length` words at the given `starts` of a word sequence, sorted by hash."""

    def __init__(self, word_ids: np.ndarray, starts: np.ndarray, length: int) -> None:
        hashes = _seed_hashes(word_ids, length)
        self._length = length
        self._starts = starts[np.argsort(hashes[starts])]
        self._hashes = hashes[self._starts]

    def shared_with(self, other: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the words covered by seeds that also occur in `other`.

        Seeds from `other` are deduplicated, so the join result is no larger than this sequence.
        """
        probe_hashes = np.sort(_seed_hashes(other, self._length))
        low = np.searchsorted(self._hashes, probe_hashes)
        probe_hashes, low = (
            probe_hashes[low < len(self._hashes)],
            low[low < len(self._hashes)],
        )
        if not len(low := np.unique(low[self._hashes[low] == probe_hashes])):
            return low
        high = np.searchsorted(self._hashes, self._hashes[low], "right")
        starts = np.concatenate(
            [self._starts[first:last] for first, last in zip(low, high)]
        )
        return np.unique(starts[:, None] + np.arange(self._length))


class _UnmarkedWords:
    """Tracks the words of a sequence not yet covered by a tile, along with its rolling Karp-Rabin hash."""

    def __init__(self, word_ids: np.ndarray) -> None:
        self.free = np.ones(len(word_ids), bool)
        powers = np.cumprod(np.full(len(word_ids), _HASH_BASE, np.uint64))
        self._running = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_ids * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(word_ids), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of `length` unmarked words."""
        marked_counts = np.append(0, np.cumsum(~self.free))
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._running[starts + length] - self._running[starts])
            * self._inverses[starts],
        )


def _longest_common_length(
    item: _UnmarkedWords, doc: _UnmarkedWords, min_length: int, max_length: int
) -> int:
    """Binary search for the greatest length at which unmarked windows share a hash, or return `min_length - 1`."""
    best_length, length = min_length - 1, max_length
    while best_length < max_length:
        if np.isin(item.windows(length)[1], doc.windows(length)[1]).any():
            best_length = length
        else:
            max_length = length - 1
        length = (best_length + max_length + 1) // 2
    return best_length


def _seed_hashes(word_ids: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_ids) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = (
            hashes * np.uint64(_HASH_BASE) + word_ids[offset : offset + len(hashes)]
        )
    return hashes


def _hash_text_seeds(texts: pa.Array, min_match: int) -> pa.Array:
    """Hash the seed at each word position of each text. No vocabulary is used, so hashes agree across tasks."""
    word_hashes = (
        [xxh64_intdigest(word.encode()) for word in split_words(text)]
        for text in texts.to_pylist()
    )
    seeds = [
        _seed_hashes(np.array(hashes, np.uint64), min_match).view(np.int64)
        for hashes in word_hashes
    ]
    return pa.array(seeds, pa.list_(pa.int64()))


def _find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    block_characters: int,
) -> DataFrame:
    """Return `_matches` for each `_doc` with candidate items. Hashing, joining and tiling all run on executors."""

    def match_blocks(blocks: pa.StructArray) -> pa.Array:
        results = []
        for block in blocks:
            index = SeedIndex(
                [(item["item_id"], item["text"]) for item in block["items"].as_py()],
                min_match,
            )
            results.append(index.matches(block["text"].as_py(), min_coverage))
        return pa.array(results, _MATCHES_TYPE)

    match_udf = chunked_udf(
        texts.sparkSession, match_blocks, from_arrow_type(_MATCHES_TYPE).simpleString()
    )
    seeds = chunked_udf(
        texts.sparkSession,
        partial(_hash_text_seeds, min_match=min_match),
        "array<bigint>",
    )(F.col("text"))
    items = materialize(
        items.withColumns({"item": F.monotonically_increasing_id(), "seeds": seeds})
    )
    item_seeds = items.selectExpr(
        "item",
        f"size(seeds) + {min_match - 1} AS words",
        "posexplode(seeds) AS (at, seed)",
    )
    item_seeds = item_seeds.withColumn(
        "span", F.sequence("at", F.col("at") + (min_match - 1))
    )
    all_doc_seeds = texts.select(
        "_doc", F.explode(F.array_distinct(seeds)).alias("seed")
    )
    doc_seeds = materialize(
        apply_bloom_filter(all_doc_seeds, item_seeds.select("seed"))
    )
    pairs = _find_candidate_pairs(doc_seeds, item_seeds, min_coverage)

    # Group candidates into blocks, so each text is scanned once per block rather than once per item.
    running_length = F.sum(F.length("text")).over(
        Window.partitionBy("_doc").orderBy("item")
    )
    candidate_items = salted_lookup(pairs, items.drop("seeds"), "item").withColumn(
        "block", F.floor(running_length / block_characters)
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("item", "item_id", "text")))
    blocks = candidate_items.groupBy("_doc", "block").agg(sorted_items.alias("items"))
    candidate_docs = apply_bloom_filter(texts, pairs.select("_doc")).dropDuplicates(
        ["_doc"]
    )
    block_matches = blocks.join(candidate_docs, "_doc").select(
        "_doc", "block", match_udf(F.struct("items", "text")).alias("found")
    )
    merged_matches = F.expr(
        "array_distinct(flatten(sort_array(collect_list(struct(block, found))).found))"
    )
    matches = materialize(
        block_matches.groupBy("_doc").agg(merged_matches.alias("_matches"))
    )
    release_materialized(items, doc_seeds, pairs)
    return matches


def _find_candidate_pairs(
    doc_seeds: DataFrame, item_seeds: DataFrame, min_coverage: float
) -> DataFrame:
    """Return the materialized (`_doc`, `item`) pairs whose shared seeds could reach `min_coverage`.

    Joining on a common seed would produce the cross product of its documents and items. To avoid this, an
    item's highest fan-out seeds are skipped and assumed to match every document, as long as they stay below
    `min_coverage` on their own. Every true match must then share at least one of the remaining seeds.
    """
    common_seeds = materialize(
        item_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _COMMON_SEED_THRESHOLD)
    )
    seed_fanout = (
        salted_lookup(doc_seeds, common_seeds, "seed", "inner")
        .groupBy("seed")
        .agg(F.sum("count").alias("pairs"))
    )
    seeds_with_fanout = materialize(salted_lookup(item_seeds, seed_fanout, "seed"))
    common_seed_words = seeds_with_fanout.where("pairs > 0").withColumn(
        "word", F.explode("span")
    )
    word_fanout = common_seed_words.groupBy("item", "words", "word").agg(
        F.max("pairs").alias("pairs")
    )
    running_coverage = F.count("*").over(
        Window.partitionBy("item").orderBy(F.desc("pairs"))
    ) / F.col("words")
    skipped_words = word_fanout.withColumn("share", running_coverage).where(
        F.col("share") < min_coverage
    )
    skip_stats = skipped_words.groupBy("item").agg(
        F.count("*").alias("granted"), F.min("pairs").alias("least")
    )
    probe_seeds = (
        seeds_with_fanout.join(skip_stats, "item", "left")
        .where("nvl(pairs < least, true)")
        .fillna(0, "granted")
    )

    shared_seeds = salted_lookup(
        doc_seeds,
        probe_seeds.select("seed", "item", "words", "granted", "span"),
        "seed",
        "inner",
    )
    covered_count = F.size(F.array_distinct(F.flatten(F.collect_set("span")))).alias(
        "covered"
    )
    pair_coverage = shared_seeds.groupBy("_doc", "item", "words", "granted").agg(
        covered_count
    )
    pairs = materialize(
        pair_coverage.where(
            F.expr("(covered + granted) / words") >= min_coverage
        ).select("_doc", "item")
    )
    release_materialized(common_seeds, seeds_with_fanout)
    return pairs


def _matches(
    spark: SparkSession, index: SeedIndex, min_coverage: float, text_column: str
) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)

    def match_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_index.value.matches(text, min_coverage)
                for text in texts.to_pylist()
            ],
            _MATCHES_TYPE,
        )

    return chunked_udf(
        spark, match_texts, from_arrow_type(_MATCHES_TYPE).simpleString()
    )(sanitize_text(text_column))
