"""SimHash near-duplicate detection: documents match when their 64-bit fingerprints are within a Hamming radius.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared exactly, using XOR and
popcount, unless their popcounts differ by more than the radius.

That filter alone still leaves a third of all pairs, so tiles are built within LSH buckets (cells). The bits
are split into radius + 1 bands, and each band's value is hashed to a cell. Matching fingerprints agree on at
least one band, so no match is missed, and the work per fingerprint depends on cell size, not corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.llm.batches import sanitize_text, ship_package, chunked_udf
from cellarbook.llm.groups import join_salted, compute_salt, collect_salts
from cellarbook.operators.graphs import connected_components
from cellarbook.operators.relational import lookup
from cellarbook.session import materialize, materialize_counting

BITS, HASH_SEED = 64, 42

# Average number of fingerprints per cell. Oversized cells are split into parts of about twice this size.
CELL_ROWS = 4096

_SHINGLES_AT_ONCE, _PAIRS_AT_ONCE = 2**15, 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    A row with a null id gets the component of a row with the same fingerprint and a non-null id, or null
    if there is none. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_udf = chunked_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )
    fingerprints = docs.select(
        F.col(id_column).alias("node"),
        fingerprint_udf(sanitize_text(text_column)).alias("fingerprint"),
    )
    return link_fingerprints(fingerprints, radius).withColumnRenamed("node", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each group from `find_near_duplicate_groups`.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, radius, id_column, text_column
    )
    canonical_ids = groups.filter(F.col(id_column) == F.col("component_id")).selectExpr(
        "component_id AS node"
    )
    packed = docs.select(F.col(id_column).alias("node"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(F.col("row")[text_column])
    )
    deduplicated = (
        packed.join(canonical_ids, "node", "left_semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter(F.col(id_column).isNull()))


def link_fingerprints(
    df: DataFrame, radius: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Add `component_id` to rows with an integer `node` and a `fingerprint`. `cell_rows` only affects performance."""
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1} bits")
    df = materialize(df.select("node", "fingerprint", compute_salt("node")))
    by_fingerprint = df.groupBy("fingerprint").agg(
        F.min("node").cast("bigint").alias("node"), collect_salts()
    )
    distinct, count = materialize_counting(by_fingerprint, "true")
    tiles = _build_tiles(
        distinct.filter("node IS NOT NULL"),
        radius,
        max(math.ceil(count / cell_rows), 1),
        cell_rows,
    )
    ship_package(df.sparkSession.sparkContext)
    edges = build_tile_pairs(tiles, radius).mapInArrow(
        partial(_compare_tiles, radius=radius), "one bigint, other bigint"
    )
    components = distinct.join(connected_components(edges), "node", "left")
    components = components.selectExpr(
        "fingerprint", "salts", "coalesce(root, node) AS component_id"
    )
    return join_salted(df, components, ["fingerprint"])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its word shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bit_counts = (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(chunk)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the unique pairs of tiles in the same cell whose popcounts differ by at most `radius`.

    Each pair has its own join key, so the comparisons for a skewed cell are spread across tasks.
    """
    explode_parts = "explode(sequence(0, parts - 1))"
    lower = tiles.withColumn("gap", F.explode(F.lit(list(range(radius + 1)))))
    lower = lower.selectExpr("*", f"{explode_parts} AS upper_part").filter(
        "gap > 0 OR part <= upper_part"
    )
    lower = lower.selectExpr(
        "band", "cell", "ones + gap AS ones", "part", "upper_part", "members AS lower"
    )
    upper = tiles.selectExpr(
        "band",
        "cell",
        "ones",
        f"{explode_parts} AS part",
        "part AS upper_part",
        "members AS upper",
    )
    return lower.join(
        upper.hint("merge"), ["band", "cell", "ones", "part", "upper_part"]
    ).select("lower", "upper")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _build_tiles(
    fingerprints: DataFrame, radius: int, num_cells: int, cell_rows: int
) -> DataFrame:
    """Collect `members` by band, cell, popcount (`ones`) and part, along with the cell's number of `parts`."""
    in_band = np.arange(BITS) % (radius + 1) == np.arange(radius + 1)[:, None]
    masks = F.array(
        *(F.lit(mask) for mask in np.packbits(in_band).view(np.int64).tolist())
    )
    bucketed = fingerprints.select(
        "node", "fingerprint", F.posexplode(masks).alias("band", "mask")
    )
    bucketed = bucketed.withColumn(
        "cell", F.expr(f"pmod(xxhash64(fingerprint & mask), {num_cells})")
    ).drop("mask")
    num_parts = F.ceil(F.count("*") / (2 * cell_rows)).cast("int").alias("parts")
    skewed_cells = bucketed.groupBy("band", "cell").agg(num_parts).filter("parts > 1")
    bucketed = lookup(bucketed, skewed_cells, ["band", "cell"]).fillna(1, ["parts"])
    tile_keys = (
        F.expr("bit_count(fingerprint) AS ones"),
        F.expr("pmod(hash(fingerprint), parts) AS part"),
    )
    return bucketed.groupBy("band", "cell", "parts", *tile_keys).agg(
        F.collect_list(F.struct("node", "fingerprint")).alias("members")
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of tile pairs, yield the edges of a spanning forest of the matches within `radius`."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for lower, upper in zip(batch["lower"], batch["upper"]):
            (nodes, fingerprints), (other_nodes, other_fingerprints) = _unpack_members(
                lower
            ), _unpack_members(upper)
            step = max(_PAIRS_AT_ONCE // len(other_fingerprints), 1)
            for start in range(0, len(fingerprints), step):
                distance = np.bitwise_count(
                    fingerprints[start : start + step, None] ^ other_fingerprints
                )
                row, column = np.divmod(
                    np.flatnonzero((distance > 0) & (distance <= radius)),
                    len(other_fingerprints),
                )
                if len(row):
                    edges.append(
                        _to_spanning_edges(
                            np.stack([nodes[start + row], other_nodes[column]])
                        )
                    )
        yield pa.record_batch(
            list(_to_spanning_edges(np.hstack(edges))), ["one", "other"]
        )


def _unpack_members(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    nodes, fingerprints = tile.values.flatten()
    return nodes.to_numpy(), fingerprints.to_numpy().view(np.uint64)


def _to_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce `edges` (one per column) to an edge from each component's smallest node to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[root], nodes])[:, root != np.arange(len(nodes))]
