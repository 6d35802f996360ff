"""Count tokens under a unigram model without materializing the tokens.

Each task inserts the distinct pre-tokens of its texts into a trie and computes the most likely (Viterbi)
segmentation once per node, so work on common prefixes is shared. A pre-token's terminal node then
holds its token count. Only the vocabulary is broadcast, and no shuffle is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cellarbook.llm.batches import (
    split_bytes,
    flatten_bytes,
    sanitize_text,
    chunked_udf,
)
from cellarbook.llm.trie import DEAD, NO_VALUE, ROOT, ByteTrie

# Extra cost of an out-of-vocabulary byte over the rarest piece, in nats.
BYTE_PENALTY = 10

# Costs are quantized to multiples of this unit, so sums are exact and ties compare equal.
COST_UNIT = 2**-16


class UnigramVocabulary:
    """A vocabulary of subword pieces and their log-probabilities, with byte fallback."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        byte_cost = BYTE_PENALTY - min(log_probabilities.values(), default=0)
        costs = {bytes([byte]): byte_cost for byte in range(256)}
        costs |= {piece.encode(): -score for piece, score in log_probabilities.items()}
        self._backwards = ByteTrie(
            {piece[::-1]: index for index, piece in enumerate(costs)}
        )
        # NumPy compares complex numbers by real part first, so the minimum has the lowest cost, then the fewest tokens.
        self._cost_and_count = np.round(np.array(list(costs.values())) / COST_UNIT) + 1j

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the vocabulary from a SentencePiece model file. See `load_piece_scores`."""
        return cls(load_piece_scores(path))

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `n_pretokens` and `n_tokens` for each text."""
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_space = data == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)

        words = split_bytes(data, starts).dictionary_encode()
        order = pc.sort_indices(words.dictionary)
        counts = np.zeros(len(order), np.int64)
        if len(order):
            counts[order.to_numpy()] = self._terminal_counts(
                words.dictionary.take(order)
            )
        word_offsets = np.searchsorted(starts, offsets)
        cumulative_counts = np.append(
            0, np.cumsum(counts.take(words.indices.to_numpy()))
        )
        return pa.StructArray.from_arrays(
            [np.diff(word_offsets), np.diff(cumulative_counts[word_offsets])],
            ["n_pretokens", "n_tokens"],
        )

    def _terminal_counts(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each of the distinct, sorted `words` by a level-order Viterbi pass over their trie."""
        parent, label, level_offsets, terminals = build_prefix_trie(words)
        node, source, piece = self._pieces_ending_at(parent, label)
        arc_offsets = np.append(0, np.cumsum(np.bincount(node)))
        best_costs = np.zeros(len(parent), complex)
        for start, end in pairwise(level_offsets.tolist()):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            candidate_costs = best_costs.take(source[arcs]) + self._cost_and_count.take(
                piece[arcs]
            )
            best_costs[start:end] = np.minimum.reduceat(
                candidate_costs, arc_offsets[start:end] - arcs.start
            )
        return best_costs.imag.take(terminals)

    def _pieces_ending_at(self, parent: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return the end node, preceding ancestor and piece id of every matching piece, sorted by end node."""
        node = ancestor = np.arange(1, len(parent), dtype=np.int32)
        state = np.full(len(node), ROOT, np.int32)
        arcs = []
        while len(node):
            state = self._backwards.step(state, label.take(ancestor))
            ancestor = parent.take(ancestor)
            piece = self._backwards.value.take(state)
            arcs.append(
                np.stack([node, ancestor, piece]).compress(piece != NO_VALUE, axis=1)
            )
            active = np.flatnonzero((state != DEAD) & (ancestor > 0))
            node = node.take(active)
            ancestor = ancestor.take(active)
            state = state.take(active)
        all_arcs = np.hstack(arcs)
        return all_arcs.take(np.argsort(all_arcs[0], kind="stable"), axis=1)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_pretokens` and `n_tokens` columns, replacing any existing columns with those names.

    Each text is prefixed with a space and split into pre-tokens: a run of spaces plus everything up to
    the next space. A pre-token's count is the number of pieces in its most likely segmentation, with ties
    broken by fewest pieces. Null and empty texts count as 0. Rows are counted independently, without
    truncation or normalisation.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    count_udf = chunked_udf(
        docs.sparkSession,
        lambda texts: broadcast_vocab.value.count(texts),
        "n_pretokens long, n_tokens long",
    )
    counts = count_udf(sanitize_text(text_column))
    return docs.withColumns(
        {name: counts[name] for name in ("n_pretokens", "n_tokens")}
    )


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log-probability of each normal (non-reserved) piece from a SentencePiece model file.

    Unigram models store these directly. BPE models only store ranks, so they are estimated with Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in reserved_checks)
    ]
    scores = {
        model.id_to_piece(index).replace("▁", " "): model.get_score(index)
        for index in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def build_prefix_trie(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie from distinct, sorted, non-empty words, numbering nodes in level order with the root as 0.

    Returns each node's parent and byte label, the first node at each depth from 1, and each word's terminal node.
    """
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets).astype(np.int32)
    position = np.arange(len(data), dtype=np.int32)
    depth = position - np.repeat(offsets[:-1].astype(np.int32), lengths)
    previous_length = np.repeat(np.insert(lengths[:-1], 0, 0), lengths)
    differs = (depth >= previous_length) | (
        data != data.take(position - previous_length)
    )
    lcp_lengths = np.minimum.reduceat(np.where(differs, depth, len(data)), offsets[:-1])

    # Each word adds one node per byte after its longest common prefix (LCP) with the previous word.
    node_positions = np.flatnonzero(depth >= np.repeat(lcp_lengths, lengths))
    keys = np.sort(
        depth.take(node_positions).astype(np.int64) << 32
        | np.arange(len(node_positions))
    )
    insertion_indices = keys & 0xFFFFFFFF
    # A node's parent is the last node inserted before it at the previous depth.
    parent = np.append(0, np.searchsorted(keys, keys - (1 << 32))).astype(np.int32)
    level_offsets = (
        np.searchsorted(keys, np.arange(lengths.max() + 1, dtype=np.int64) << 32) + 1
    )
    node_ids = np.empty(len(node_positions), np.int64)
    node_ids[insertion_indices] = np.arange(1, len(node_positions) + 1)
    return (
        parent,
        np.insert(data.take(node_positions.take(insertion_indices)), 0, 0),
        level_offsets,
        node_ids[np.cumsum(lengths - lcp_lengths) - 1],
    )
