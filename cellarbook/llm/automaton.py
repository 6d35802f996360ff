"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by BPE.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a self-loop for every byte and applies the merges one at a
time. Each byte string corresponds to exactly one path, whose arcs (transitions) are its tokens.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cellarbook.llm.batches import split_bytes, flatten_bytes
from cellarbook.llm.trie import DEAD, NO_VALUE, ROOT, ByteTrie

# A merge rule as token ids: (left, right, merged).
Merge = tuple[int, int, int]

START_STATE = 0

# One vectorized step over all words costs about as much as this many scalar steps over a single word.
FEW_WORDS = 32

_POSITIONS_PER_CHUNK = 2**14


class TokenAutomaton:
    """A tokenization DFA built from `merges` in rank order. `labels` holds the bytes of each token.

    All arcs with the same label lead to the same state, so the transition table stores only each
    token's target state and, for each state, the column ranges in which it has no arc.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        base_tokens: Sequence[int],
        merges: Sequence[Merge],
    ) -> None:
        columns, subtree_ends = _assign_token_columns(len(labels), base_tokens, merges)
        # A state is stored as the sorted bounds of its missing-arc ranges. The start state has every arc.
        targets = dict.fromkeys(base_tokens, start_state := array("i"))
        for left, right, merged in merges:
            if (
                left in targets
                and right in targets
                and bisect_right(targets[left], columns[right]) % 2 == 0
            ):
                # Add a `merged` arc in place of `left` then `right`. Redirect `left` to a copy of its
                # target that has no arc for `right` or for the tokens that later merges extend it into.
                targets[merged] = targets[right]
                targets[left] = _copy_without_arcs(
                    targets[left], columns[right], subtree_ends[right]
                )
            subtree_ends[left] = columns[merged]

        states = {id(state): state for state in (start_state, *targets.values())}
        state_indices = {object_id: index for index, object_id in enumerate(states)}
        width = len(labels) + 1
        cell_dtype = np.min_scalar_type(len(states) * width)
        self._column = np.array(columns, cell_dtype)
        self._target = np.zeros(len(labels), cell_dtype)
        self._target[list(targets)] = [
            state_indices[id(state)] * width for state in targets.values()
        ]
        row_offsets = np.repeat(
            np.arange(len(states), dtype=cell_dtype) * width,
            [len(state) for state in states.values()],
        )
        self._gaps = row_offsets + np.frombuffer(
            b"".join(states.values()), np.intc
        ).astype(cell_dtype)

        token_by_label = {labels[token]: token for token in targets}
        self._arcs = ByteTrie(token_by_label)
        self._shorter = np.array(
            [_longest_prefix(label[:-1], token_by_label) for label in labels], np.int32
        )
        self._length = np.array([len(label) for label in labels], np.int32)
        self._labels = pa.array([*labels, b""], pa.large_binary())
        self._spanned = np.zeros((256, 256), bool)
        for pair in {pair for label in token_by_label for pair in pairwise(label)}:
            self._spanned[pair] = True

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        return (
            np.searchsorted(self._gaps, states + self._column.take(tokens), "right") & 1
            == 0
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty.

        The search is vectorized across words. Each word tries the arcs matching its next bytes, longest
        first, and backtracks at dead ends. Only one path reaches a position, so none is entered twice.
        Once at most `FEW_WORDS` remain, they fall back to a scalar loop that gives the same tokens.
        """
        data, offsets = flatten_bytes(words)
        token_at = np.full(len(data), NO_VALUE, np.int32)
        backpointers = np.zeros(len(data), np.int64)
        states = np.full(len(data), START_STATE, self._target.dtype)
        # A byte pair that occurs in no label is never merged, so split long words there to encode in parallel.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        positions, ends = boundaries[:-1], boundaries[1:]
        tokens = self._longest_arc(data, positions, ends)
        while len(positions) > FEW_WORDS:
            token_at[positions] = tokens
            must_backtrack = tokens == NO_VALUE
            can_advance = self.has_arc(states.take(positions), tokens) & ~must_backtrack
            next_positions = np.where(
                must_backtrack,
                backpointers.take(positions),
                positions + can_advance * self._length.take(tokens),
            )
            advancing = np.flatnonzero(can_advance & (next_positions < ends))
            reached = next_positions.take(advancing)
            backpointers[reached], states[reached] = positions.take(
                advancing
            ), self._target.take(tokens.take(advancing))
            tokens = self._shorter.take(token_at.take(next_positions, mode="clip"))
            tokens[advancing] = self._longest_arc(data, reached, ends.take(advancing))
            active = np.flatnonzero(next_positions < ends)
            positions = next_positions.take(active)
            ends = ends.take(active)
            tokens = tokens.take(active)
        for start, stop in zip(
            boundaries.take(np.searchsorted(boundaries, ends) - 1), ends
        ):
            token_at[start:stop] = self._walk_alone(data[start:stop])
        starts = np.flatnonzero(token_at != NO_VALUE)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), token_at.take(starts)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Concatenate the bytes of each list of tokens, skipping null and unknown ids."""
        tokens = token_ids.flatten().fill_null(NO_VALUE).to_numpy()
        unknown_id = len(self._length)
        data, offsets = flatten_bytes(
            self._labels.take(
                np.where((tokens >= 0) & (tokens < unknown_id), tokens, unknown_id)
            )
        )
        return split_bytes(
            data,
            offsets.take(
                np.cumsum([0, *token_ids.value_lengths().fill_null(0).to_pylist()])
            ),
        )

    def _walk_alone(self, word: np.ndarray) -> np.ndarray:
        """Encode one word with a scalar loop, returning the token that starts at each byte or `NO_VALUE`."""
        chunks = np.array_split(
            np.arange(len(word)), len(word) // _POSITIONS_PER_CHUNK + 1
        )
        arcs = [
            self._longest_arc(word, chunk, np.full(len(chunk), len(word)))
            for chunk in chunks
        ]
        longest_tokens = memoryview(np.concatenate([*arcs, [NO_VALUE]], dtype=np.int32))
        columns, targets, gaps = map(
            memoryview, (self._column, self._target, self._gaps)
        )
        prefix_tokens = memoryview(self._shorter)
        token_lengths = memoryview(self._length)
        path = array("i")
        position = 0
        token = longest_tokens[0]
        while position < len(word):
            if token == NO_VALUE:
                last_token = path.pop()
                position = position - token_lengths[last_token]
                token = prefix_tokens[last_token]
            elif (
                bisect_right(
                    gaps, (targets[path[-1]] if path else START_STATE) + columns[token]
                )
                % 2
            ):
                token = prefix_tokens[token]
            else:
                path.append(token)
                position += token_lengths[token]
                token = longest_tokens[position]
        token_at = np.full(len(word), NO_VALUE, np.int32)
        lengths = self._length.take(path)
        token_at[np.cumsum(lengths) - lengths] = path
        return token_at

    def _longest_arc(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the longest token matching at each position without crossing the end of its word."""
        longest_tokens = np.empty(len(positions), np.int32)
        indices = np.arange(len(positions))
        nodes = np.full(len(positions), ROOT, np.int32)
        while len(indices):
            nodes = self._arcs.step(nodes, data.take(positions))
            positions = positions + 1
            tokens = self._arcs.value.take(nodes)
            matched = np.flatnonzero(tokens != NO_VALUE)
            longest_tokens[indices.take(matched)] = tokens.take(matched)
            active = np.flatnonzero((nodes != DEAD) & (positions < ends))
            indices = indices.take(active)
            nodes = nodes.take(active)
            positions = positions.take(active)
            ends = ends.take(active)
        return longest_tokens


def _assign_token_columns(
    num_tokens: int, base_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column and the exclusive end of its subtree's column range.

    A merged token is a child of its left token. The earliest merge is placed last, so a token's
    remaining descendants form one contiguous column range at every step of the construction.
    """
    subtree_sizes = [1] * num_tokens
    columns = [0] * num_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    next_column = 0
    for token in base_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
    remaining = subtree_sizes.copy()
    for left, _, merged in merges:
        remaining[left] -= subtree_sizes[merged]
        columns[merged] = columns[left] + remaining[left]
    return columns, [start + size for start, size in zip(columns, subtree_sizes)]


def _copy_without_arcs(state: array, low: int, high: int) -> array:
    """Return a copy of `state` with the arcs in columns [`low`, `high`) removed."""
    first = bisect_left(state, low)
    last = bisect_right(state, high)
    bounds = [bound for bound, index in ((low, first), (high, last)) if index % 2 == 0]
    return state[:first] + array("i", bounds) + state[last:]


def _longest_prefix(label: bytes, token_by_label: dict[bytes, int]) -> int:
    while label and label not in token_by_label:
        label = label[:-1]
    return token_by_label.get(label, NO_VALUE)
