"""Test greedy string tiling against a reference implementation, and test contamination detection."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellarbook.llm.decontamination import (
    SeedIndex,
    drop_contaminated,
    greedy_tiles,
    mark_contamination,
)
from cellarbook.llm.queries import benchmark_contamination
from cellarbook.llm.tables import read_table
from tests.compare import rows
from tests.llm.build import documents, get_physical_plan, prose, table

BENCHMARK_ITEM_WORDS = [f"w{number}" for number in range(20)]
WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(
    pattern: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length, start, pos in product(
        range(len(pattern), min_match - 1, -1), range(len(pattern)), range(len(text))
    ):
        if (
            len(span := pattern[start : start + length]) == length
            and span == text[pos : pos + length]
        ):
            pattern[start : start + length], text[pos : pos + length] = [-1] * length, [
                -2
            ] * length
            tiles.append((start, pos, length))
    return tiles


def benchmark(spark, *items):
    return table(spark, "item_id bigint, text string", items, clashing=["doc_id"])


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint32), np.array(text, np.uint32), min_match
    )
    assert tiles == reference_tiles(pattern, text, min_match)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(WORD_IDS_STRATEGY, max_size=4), WORD_IDS_STRATEGY)
def test_seed_index_finds_all_matching_items_and_tiles(items, text):
    index = SeedIndex([(item_id, str(item)) for item_id, item in enumerate(items)], 3)
    tilings = [
        (item_id, len(item), reference_tiles(item, text, 3))
        for item_id, item in enumerate(items)
        if item
    ]
    matches = [
        (item_id, sum(length for _, _, length in tiles) / size, tiles)
        for item_id, size, tiles in tilings
    ]
    assert index.matches(str(text), 0.5) == [
        match for match in matches if match[1] >= 0.5
    ]


def test_non_adjacent_spans_produce_separate_tiles():
    index = SeedIndex([(1, " ".join(BENCHMARK_ITEM_WORDS))], 4)
    text = " ".join(
        ["first", *BENCHMARK_ITEM_WORDS[:10], "and", "then", *BENCHMARK_ITEM_WORDS[10:]]
    )
    assert index.matches(text, 1) == [(1, 1.0, [(0, 1, 10), (10, 13, 10)])]


def test_document_containing_every_item_is_scanned_only_once(monkeypatch):
    items = [
        (i, " ".join(f"{word}_{i}" for word in BENCHMARK_ITEM_WORDS))
        for i in range(1000)
    ]
    scan_lengths = []

    def spy_greedy_tiles(pattern, text, min_match):
        scan_lengths.append(len(text))
        return greedy_tiles(pattern, text, min_match)

    monkeypatch.setattr("cellarbook.llm.decontamination.greedy_tiles", spy_greedy_tiles)
    matches = SeedIndex(items, 4).matches(" ".join(text for _, text in items), 0.5)
    assert matches == [(i, 1.0, [(0, 20 * i, 20)]) for i in range(1000)]
    assert sum(scan_lengths) == 20_000


def test_hash_collision_does_not_produce_tile():
    # A Thue-Morse string and its complement have the same polynomial hash modulo 2**64.
    pattern = np.array([i.bit_count() % 2 + 1 for i in range(2048)], np.uint32)
    assert greedy_tiles(pattern, 3 - pattern, 2048) == []


def test_detects_reordered_and_reformatted_spans_across_block_sizes(spark):
    texts = [
        " ".join([prose(1, 1000) * 400, *BENCHMARK_ITEM_WORDS]),
        ",\n".join(
            [
                *BENCHMARK_ITEM_WORDS[12:],
                prose(2),
                *BENCHMARK_ITEM_WORDS[:5],
                "and",
                *BENCHMARK_ITEM_WORDS[5:12],
            ]
        ).upper(),
        " ".join(BENCHMARK_ITEM_WORDS[:10]),
        " ".join(BENCHMARK_ITEM_WORDS[:9] * 5),
        " ".join(reversed(BENCHMARK_ITEM_WORDS)),
        "too short",
        "",
        None,
    ]
    docs = documents(spark, texts, clashing=["matches", "item_id"])
    items = benchmark(
        spark,
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (7, " ".join(BENCHMARK_ITEM_WORDS)),
        (8, "too short"),
        (None, None),
    )
    for block_characters in (10_000, 80):
        marked = mark_contamination(docs, items, block_characters=block_characters)
        matches = marked.selectExpr("doc_id", "inline(matches)").withColumn(
            "tiles", F.col("tiles.words")
        )
        assert rows(matches) == [
            (0, 7, 1.0, [20]),
            (1, 7, 1.0, [8, 7, 5]),
            (2, 7, 0.5, [10]),
        ]


def test_large_benchmark_is_indexed_only_on_executors_with_same_matches(
    spark, monkeypatch
):
    # Synthetic questions whose common prefix covers from a third to over half of their words.
    rng = random.Random(0)
    questions = [
        [*BENCHMARK_ITEM_WORDS[:8], *prose(i, 6 + i % 10).split()] for i in range(100)
    ]
    texts = [
        " ".join([prose(-1, 5), *words[rng.randrange(9) : rng.randint(8, 20)]])
        for words in questions
    ]
    docs = documents(
        spark,
        [
            *texts,
            texts[0],
            " ".join(BENCHMARK_ITEM_WORDS[:8]),
            None,
            *[" ".join(BENCHMARK_ITEM_WORDS[:4])] * 40_000,
        ],
        ["item"],
    )
    items = benchmark(
        spark, *((-i or None, " ".join(words)) for i, words in enumerate(questions))
    )
    expected = mark_contamination(docs, items).orderBy("doc_id").collect()
    assert 20 < sum(bool(row.matches) for row in expected) < 100

    # Workers import the class separately, so this only prevents the driver from building an index.
    monkeypatch.delattr(SeedIndex, "__init__")
    assert (
        mark_contamination(docs, items, block_characters=1000)
        .orderBy("doc_id")
        .collect()
        == expected
    )


def test_preserves_clean_rows_without_shuffle(spark):
    values = [
        (1, " ".join(BENCHMARK_ITEM_WORDS)),
        (2, prose(1)),
        (2, prose(1)),
        (None, None),
    ]
    docs = table(
        spark, "doc_id bigint, text string", values, clashing=["matches", "row"]
    )
    items = benchmark(spark, (None, " ".join(BENCHMARK_ITEM_WORDS)))
    clean_docs = drop_contaminated(docs, items)
    assert "Exchange" not in get_physical_plan(clean_docs)
    assert rows(clean_docs) == rows(docs.filter("doc_id IS DISTINCT FROM 1"))
    assert rows(drop_contaminated(docs, benchmark(spark))) == rows(docs)
    assert rows(drop_contaminated(documents(spark, []), items)) == []


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        text for (text,) in rows(read_table(spark, sample_dir, "benchmark"), "text")
    ]
    docs = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        rows(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
