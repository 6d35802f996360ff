"""A trie of byte strings with vectorized traversal."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

DEAD, ROOT, NO_VALUE = 0, 1, -1


class ByteTrie:
    """Maps byte strings to integers. `value[node]` is the value of the key ending at `node`, or `NO_VALUE`.

    Each byte is looked up as two 4-bit nibbles, which uses an eighth of the memory of a 256-way transition table.
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        children: dict[int, int] = {}
        terminals = []
        for key in values:
            node = ROOT
            for byte in key:
                node = children.setdefault(node << 8 | byte, len(children) + ROOT + 1)
            terminals.append(node)
        num_nodes = len(children) + ROOT + 1
        self.value = np.full(num_nodes, NO_VALUE, np.int32)
        self.value[terminals] = list(values.values())

        edges = np.fromiter(children, np.int64, len(children))
        high_keys, high_indices = np.unique(edges >> 4, return_inverse=True)
        self._high = np.zeros(num_nodes << 4, np.int32)
        self._high[high_keys] = np.arange(1, len(high_keys) + 1) << 4
        self._low = np.zeros((len(high_keys) + 1) << 4, np.int32)
        self._low[(high_indices + 1) << 4 | edges & 15] = list(children.values())

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding byte in `data`, or `DEAD` if there is none."""
        return self._low.take(self._high.take(nodes << 4 | data >> 4) | data & 15)
