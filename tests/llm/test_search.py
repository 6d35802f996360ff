"""Tests for pivot-based top-k search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cellarbook.llm.search import (
    PivotIndex,
    PivotTable,
    top_k_with_pruning,
    choose_block_counts,
    compute_pivot_distances,
    quantize,
    compute_score_bounds,
    search_block,
)
from tests.compare import rows
from tests.llm.build import get_physical_plan, table

SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = {
            (-sum(map(math.prod, zip(query, vector))), candidate_id)
            for candidate_id, vector in vectors
            if candidate_id != query_id
        }
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_handles_ties_duplicates_and_ragged_vectors_across_blocks(spark):
    rng = random.Random(1)
    vectors = [
        (vec_id, [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))])
        for vec_id in range(200)
    ]
    vectors += [(vec_id, [3, 3, 3]) for vec_id in range(200, 300)]
    invalid_vectors = [(None, [9, 9]), (400, None), (420, [9, None])]
    vectors_df = table(
        spark,
        SCHEMA,
        vectors + vectors[:50] + invalid_vectors,
        clashing=["distances", "block", "score"],
    )
    result_df = PivotIndex(vectors_df, pivots=6).search(
        vectors_df.filter("vec_id % 20 = 0"), k=5, block_rows=64
    )
    assert get_physical_plan(result_df).count("Exchange") == 3
    assert rows(result_df) == reference_top_k(vectors, vectors[::20], 5)


def test_searches_all_query_and_candidate_block_pairs(spark):
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-9, 9, (60, 3)).tolist())
    )
    vectors_df = table(spark, SCHEMA, vectors)
    result_df = PivotIndex(vectors_df).search(
        vectors_df.filter("vec_id % 2 = 0"), k=5, block_rows=20
    )
    assert rows(result_df) == reference_top_k(vectors, vectors[::2], 5)


@pytest.mark.parametrize("size", [0, 2040, 2050, 47_453_100, 47_453_200, 10**9])
def test_nearly_equal_scores_are_exact_across_tiles(size):
    # These sizes put squared norms on either side of 2**24 and 2**53, where float32 and float64 lose integer precision.
    vectors = size + np.random.default_rng(size).integers(-2, 3, (150, 4))
    distances = compute_pivot_distances(
        vectors, vectors[:8] * np.array([[1.0], [-1.0]] * 4)
    ).T.astype(np.float32)
    candidates = pa.table(
        {
            "vec_id": np.arange(150)[::-1],
            "vector": list(vectors),
            "distances": list(distances),
        }
    )
    actual = search_block(candidates.slice(0, 20), candidates, k=5, tile_rows=16)
    candidate_rows = list(zip(candidates["vec_id"].to_pylist(), vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(
            candidate_rows, candidate_rows[:20], 5
        )
    ]
    assert list(zip(*actual.to_pydict().values())) == expected
    assert len(search_block(candidates.slice(0, 0), candidates, k=5)) == 0
    assert len(search_block(candidates, candidates.slice(0, 0), k=5)) == 0


def test_chooses_minimum_block_counts_for_memory_and_cores():
    assert choose_block_counts(120_000, 6_000_000, block_rows=80_000, cores=8) == (
        2,
        75,
    )
    assert choose_block_counts(120_000, 6_000_000, block_rows=80_000, cores=1000) == (
        2,
        500,
    )
    assert choose_block_counts(0, 0, block_rows=80_000, cores=1000) == (1, 1)


@pytest.mark.parametrize(
    "vectors", [[], [(1, [2]), (2, [-3]), (3, [0])]], ids=["none", "fewer than k"]
)
def test_handles_fewer_than_k_vectors(spark, vectors):
    vectors_df = table(spark, SCHEMA, vectors)
    assert rows(PivotIndex(vectors_df).search(vectors_df, k=5)) == reference_top_k(
        vectors, vectors, 5
    )


def test_upper_bounds_hold_and_prune_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (5000, 4))
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    distances = compute_pivot_distances(vectors, vectors[:32] * 1.0)
    candidates = PivotTable(np.arange(5000), vectors, squared_norms, distances)
    for query_id in range(100, 120):
        upper_bounds = compute_score_bounds(
            candidates, squared_norms[query_id], distances[:, query_id]
        )
        exact_scores = vectors @ vectors[query_id]
        _, scores, num_scored = top_k_with_pruning(
            candidates, upper_bounds, query_id, vectors[query_id], 5
        )
        assert (upper_bounds >= exact_scores).all()
        assert (
            scores.tolist()
            == sorted(np.delete(exact_scores, query_id), reverse=True)[:5]
            and num_scored < 500
        )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, math.nan], [-math.inf], [None, 1.0], None]
    vectors_df = table(
        spark, "vec_id int, vector array<float>", list(enumerate(vectors))
    )
    assert [
        vector
        for _, vector in rows(vectors_df.select("vec_id", quantize("vector", 256)))
    ] == [[128, -1], *[None] * 4]
