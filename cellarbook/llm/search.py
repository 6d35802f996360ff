"""Exact top-k search by integer inner product, using a pivot table to prune candidates.

Each vector's distances to a set of pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on their distance,
which gives an upper bound on their inner product: q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2. Candidates
are scored in descending order of that upper bound until it falls below the k-th best score.

Queries and candidates are cogrouped by block pair, so neither side has to fit in one task or a broadcast.
Each side is replicated once per block of the other, so blocks are as large as task memory allows. A task
processes its candidates one tile at a time, using each query's running top-k to prune the next tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cellarbook.llm.batches import ship_package
from cellarbook.session import materialize_counting

# Number of vectors sampled for pivot selection. The choice of pivots affects performance, never results.
PIVOT_SAMPLE_SIZE = 2048

# Target number of vector components and pivot distances per query or candidate block (about 64 MB).
BLOCK_ELEMENTS = 2**23

# Candidates per tile, sized so that a tile stays in the CPU cache between queries.
TILE_ROWS = 8192

# Scores fit in 64 bits as long as every squared length is below this limit.
_MAX_SQUARED_LENGTH = 2.0**62

# Relative tolerance used to widen the bounds, several times the rounding error of float32 distances.
_TOLERANCE = 1e-6

_EMPTY_ARRAY = np.empty(0, np.int64)


class PivotTable(NamedTuple):
    """A batch of indexed vectors. `distances` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    distances: np.ndarray


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


class PivotIndex:
    """An index that stores `vectors` (an integer `vec_id` and an integer array `vector`) with their pivot distances.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and a vector
    whose norm could overflow a 64-bit score raises an error. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, pivots: int = 32) -> None:
        sample = (
            _filter_valid_vectors(vectors)
            .orderBy(F.xxhash64("vec_id"))
            .limit(PIVOT_SAMPLE_SIZE)
            .toArrow()
        )
        self._pivots = _select_farthest_pivots(
            _to_matrix(sample["vector"].combine_chunks()).astype(float), pivots
        )
        self._rows, self._count = self._with_distances(vectors)

    def search(
        self, queries: DataFrame, k: int, block_rows: int | None = None
    ) -> DataFrame:
        """Return the `rank`, `vec_id` and `score` of the top `k` matches per `query_id`, excluding its own id.

        Ties are broken by ascending id, and a query with fewer than `k` candidates returns them all.
        Duplicate query or candidate ids are deduplicated, keeping the highest score. `block_rows` only
        affects speed and memory use. It defaults to the number of rows that hold `BLOCK_ELEMENTS` values.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        indexed_queries, query_count = self._with_distances(queries)
        block_rows = block_rows or math.ceil(
            BLOCK_ELEMENTS / max(sum(self._pivots.shape), 1)
        )
        cores = queries.sparkSession.sparkContext.defaultParallelism
        query_blocks, candidate_blocks = choose_block_counts(
            query_count, self._count, block_rows, cores
        )

        def group_by_block_pair(
            df: DataFrame, own_blocks: int, other_blocks: int, pair_expr: str
        ) -> GroupedData:
            bucketed = df.withColumn(
                "own", F.pmod(F.hash("vec_id", "vector"), F.lit(own_blocks))
            )
            replicated = bucketed.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
            )
            paired = replicated.select(F.expr(pair_expr).alias("pair"), *df.columns)
            # Block pairs are small but compute-heavy, so give each one its own partition.
            return paired.repartitionById(
                query_blocks * candidate_blocks, "pair"
            ).groupBy("pair")

        left = group_by_block_pair(
            indexed_queries,
            query_blocks,
            candidate_blocks,
            f"own * {candidate_blocks} + other",
        )
        right = group_by_block_pair(
            self._rows,
            candidate_blocks,
            query_blocks,
            f"other * {candidate_blocks} + own",
        )
        matches = left.cogroup(right).applyInArrow(
            lambda query_block, candidates: search_block(query_block, candidates, k),
            "query_id bigint, vec_id bigint, score bigint",
        )
        deduplicated = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _with_distances(self, vectors: DataFrame) -> tuple[DataFrame, int]:
        ship_package(vectors.sparkSession.sparkContext)
        schema = "vec_id bigint, vector array<bigint>, distances array<float>"
        return materialize_counting(
            _filter_valid_vectors(vectors).mapInArrow(
                partial(_add_pivot_distances, pivots=self._pivots), schema
            ),
            "true",
        )


def choose_block_counts(
    query_count: int, candidate_count: int, block_rows: int, cores: int
) -> tuple[int, int]:
    """Return the smallest query and candidate block counts that fit each block in a task and keep the cores busy."""
    query_blocks = max(math.ceil(query_count / block_rows), 1)
    blocks_for_parallelism = min(
        math.ceil(cores / query_blocks), math.ceil(candidate_count / TILE_ROWS)
    )
    return query_blocks, max(
        math.ceil(candidate_count / block_rows), blocks_for_parallelism, 1
    )


def compute_score_bounds(
    table: PivotTable, squared_length: float, distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each candidate's score, given a query's squared length and pivot distances."""
    diffs = table.distances - distances[:, None]
    min_distances = np.abs(diffs, out=diffs).max(axis=0, initial=0).astype(float)
    min_distances = np.maximum(
        min_distances * (1 - _TOLERANCE) - _TOLERANCE * distances.max(initial=0), 0
    )
    return (
        (squared_length + table.squared_lengths) * (1 + _TOLERANCE) - min_distances**2
    ) / 2


def top_k_with_pruning(
    table: PivotTable,
    upper_bounds: np.ndarray,
    query_id: int,
    query: np.ndarray,
    k: int,
    running_top_k: tuple[np.ndarray, np.ndarray] = (_EMPTY_ARRAY, _EMPTY_ARRAY),
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of a query's top `k` candidates, and the number of candidates scored.

    `running_top_k` holds the ids and scores from previous tables, which the candidates must beat or tie.
    """
    ids, scores = running_top_k
    num_scored = 0
    threshold = scores[-1] if len(scores) == k else np.iinfo(np.int64).min
    unpruned = np.flatnonzero(upper_bounds >= threshold)
    order = unpruned.take(np.argsort(-upper_bounds.take(unpruned)))
    while num_scored < len(order) and upper_bounds[order[num_scored]] >= threshold:
        chunk = order[num_scored : 2 * num_scored + 8 * k]
        num_scored += len(chunk)
        chunk_scores = (table.vectors.take(chunk, axis=0) @ query).astype(np.int64)
        chunk_ids = table.ids.take(chunk)
        is_eligible = (chunk_scores >= threshold) & (chunk_ids != query_id)
        if is_eligible.any():
            ids = np.append(ids, chunk_ids[is_eligible])
            scores = np.append(scores, chunk_scores[is_eligible])
            ranked = np.lexsort((ids, -scores))
            ranked = ranked[np.sort(np.unique(ids[ranked], return_index=True)[1])[:k]]
            ids, scores = ids[ranked], scores[ranked]
            threshold = scores[-1] if len(scores) == k else threshold
    return ids, scores, num_scored


def search_block(
    queries: pa.Table, candidates: pa.Table, k: int, tile_rows: int = TILE_ROWS
) -> pa.Table:
    """Return the top `k` candidates per query in a block pair. Both tables have `vec_id`, `vector` and `distances`."""
    query_table = _build_pivot_table(queries)
    top_k = [(_EMPTY_ARRAY, _EMPTY_ARRAY)] * len(queries)
    for start in range(0, len(candidates), tile_rows):
        tile = _build_pivot_table(candidates.slice(start, tile_rows))
        width = min(query_table.vectors.shape[1], tile.vectors.shape[1])
        exact_dtype = _choose_exact_dtype(
            max(query_table.squared_lengths.max(initial=0), tile.squared_lengths.max())
        )
        tile = tile._replace(
            vectors=np.ascontiguousarray(tile.vectors[:, :width], exact_dtype)
        )
        for row, query in enumerate(query_table.vectors[:, :width].astype(exact_dtype)):
            upper_bounds = compute_score_bounds(
                tile, query_table.squared_lengths[row], query_table.distances[:, row]
            )
            top_k[row] = top_k_with_pruning(
                tile, upper_bounds, query_table.ids[row], query, k, top_k[row]
            )[:2]
    columns = {
        "query_id": query_table.ids.repeat([len(ids) for ids, _ in top_k]),
        "vec_id": np.concatenate([_EMPTY_ARRAY, *(ids for ids, _ in top_k)]),
        "score": np.concatenate([_EMPTY_ARRAY, *(scores for _, scores in top_k)]),
    }
    return pa.table(columns)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between vectors and pivots of the same dimension, with one row per pivot."""
    return np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    ).reshape(len(pivots), len(vectors))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")


def _to_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots far from the origin and from each other, since those give the tightest bounds."""
    pivot_indices = []
    min_distances = np.linalg.norm(sample, axis=1)
    for _ in range(min(num_pivots, len(sample))):
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[pivot_indices[-1]], axis=1)
        )
    return sample[pivot_indices]


def _add_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        if (np.square(vectors).sum(axis=1) >= _MAX_SQUARED_LENGTH).any():
            raise OverflowError(
                "a vector is so long that its scores may not fit 64 bits"
            )
        distances = compute_pivot_distances(
            vectors, np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
        distance_lists = pa.ListArray.from_arrays(
            offsets, distances.T.ravel().astype(np.float32)
        )
        yield batch.append_column("distances", distance_lists)


def _build_pivot_table(table: pa.Table) -> PivotTable:
    vectors, distances = (
        _to_matrix(table[name].combine_chunks()) for name in ("vector", "distances")
    )
    squared_lengths = np.square(vectors, dtype=float).sum(axis=1)
    return PivotTable(
        table["vec_id"].to_numpy(),
        vectors,
        squared_lengths,
        np.ascontiguousarray(distances.T),
    )


def _choose_exact_dtype(squared_length: float) -> type[np.number]:
    """Return the fastest dtype that is exact for integers up to `squared_length`, and so for a score's partial sums."""
    if squared_length < 2**24:
        return np.float32
    return np.float64 if squared_length < 2**53 else np.int64
