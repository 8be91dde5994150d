"""A double-array trie, based on Aoe, "An efficient digital search algorithm" (1989).

Each node is an array slot. The child of node ``s`` for code ``c`` is slot ``BASE[s] + c``, provided
that ``CHECK`` holds ``s`` at that slot. Insertion and traversal are vectorized across all
sequences, one depth at a time.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from courseloom.llm.tasks import sizes_to_offsets

ROOT = 0
NO_NODE = -1

_FREE_SLOT = -2
_INITIAL_CANDIDATES = 32
_MAX_PROBES = 2**18


def iter_by_depth(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the indices of the sequences that reach it and their flat array positions."""
    starts = sizes_to_offsets(lengths)
    rows = np.arange(len(lengths))
    for depth in range(lengths.max(initial=0)):
        rows = rows[lengths[rows] > depth]
        yield rows, starts[rows] + depth


class DoubleArrayTrie:
    """A trie over sequences of small, non-negative integers, concatenated in ``codes``."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(len(codes) + 1, np.int64)
        self.check = np.full(len(codes) + 1, _FREE_SLOT)
        self._first_free = ROOT + 1
        alphabet_size = int(codes.max(initial=0)) + 1
        nodes = np.full(len(lengths), ROOT)
        for rows, positions in iter_by_depth(lengths):
            self._add_edges(
                *np.divmod(
                    np.unique(nodes[rows] * alphabet_size + codes[positions]),
                    alphabet_size,
                )
            )
            nodes[rows] = self.base[nodes[rows]] + codes[positions]

    def children(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code, or ``NO_NODE`` if there is none."""
        slots = self.base[nodes] + codes
        exists = (slots < len(self.check)) & (
            self.check.take(slots, mode="clip") == nodes
        )
        return np.where(exists, slots, NO_NODE)

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Traverse the trie for each sequence and return the node reached after each code."""
        nodes = np.full(len(lengths), ROOT)
        visited = np.zeros(len(codes), np.int64)
        for rows, positions in iter_by_depth(lengths):
            visited[positions] = nodes[rows] = self.children(
                nodes[rows], codes[positions]
            )
        return visited

    def _add_edges(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Allocate slots for multi-child nodes first, then fill the gaps with single children."""
        bounds = np.flatnonzero(np.diff(parents, prepend=NO_NODE, append=NO_NODE))
        slot = self._first_free
        for low, high in pairwise(bounds.tolist()):
            if high - low > 1:
                offsets = codes[low:high] - codes[low]
                (slot,) = self._room_for(offsets, slot, 1)
                self.base[parents[low]], self.check[slot + offsets] = (
                    slot - codes[low],
                    parents[low],
                )

        single_edges = bounds[:-1][np.diff(bounds) == 1]
        free_slots = self._room_for(
            np.zeros(1, np.int64), self._first_free, len(single_edges) + 1
        )
        slots, self._first_free = free_slots[:-1], free_slots[-1]
        self.base[parents[single_edges]], self.check[slots] = (
            slots - codes[single_edges],
            parents[single_edges],
        )

    def _room_for(self, offsets: np.ndarray, start: int, count: int) -> np.ndarray:
        """Find the first ``count`` slots at or after ``start`` where all ``slot + offsets`` are free."""
        free_slots = []
        n_candidates = count + _INITIAL_CANDIDATES
        while sum(map(len, free_slots)) < count:
            self._reserve(start + n_candidates + offsets[-1])
            slots = np.arange(start, start + n_candidates)
            free_slots.append(
                slots[(self.check[offsets[:, None] + slots] == _FREE_SLOT).all(axis=0)]
            )
            start = start + n_candidates
            n_candidates = min(2 * n_candidates, _MAX_PROBES // len(offsets) + 1)
        return np.concatenate(free_slots)[:count]

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            pad_width = (0, 2 * size - len(self.check))
            self.base = np.pad(self.base, pad_width)
            self.check = np.pad(self.check, pad_width, constant_values=_FREE_SLOT)
