"""Hierarchical index over bit fingerprints in Gray order.

Neighbours in Gray order differ in few bits, so runs of sorted fingerprints share many of them.
Every node of the tree stores the bits its fingerprints share and its parent's don't. A search
adds up the differences on the way down and leaves a node out as soon as they exceed the limit,
together with all fingerprints below it.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
QUERIES_AT_ONCE = 2048


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class GrayIndex:
    """Index over distinct 64-bit codes; ``codes`` holds them in Gray order."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")].astype(np.uint64)
        ones, zeros = self.codes, ~self.codes
        levels = [(ones, ones | zeros)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, ones | zeros))
        # From the top down: shared bit values, and the bits that the level above doesn't settle.
        self.levels = []
        for depth, (pattern, shared) in enumerate(levels):
            if depth + 1 < len(levels):
                shared = shared & ~np.repeat(levels[depth + 1][1], FANOUT)[: len(shared)]
            self.levels.insert(0, (pattern, shared))

    def within(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, code position) that differ in at most ``limit`` bits."""
        top = len(self.levels[0][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        gathered = np.zeros(len(query), dtype=np.int64)
        for depth, (pattern, settled) in enumerate(self.levels):
            if depth:
                query = np.repeat(query, FANOUT)
                gathered = np.repeat(gathered, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(pattern)
                query, gathered, node = query[inside], gathered[inside], node[inside]
            gathered = gathered + np.bitwise_count((queries[query] ^ pattern[node]) & settled[node])
            near = gathered <= limit
            query, gathered, node = query[near], gathered[near], node[near]
        return query, node

    def groups(self, limit: int) -> np.ndarray:
        """For each code, the position of the first code that links of ``limit`` bits lead to."""
        label = np.arange(len(self.codes))
        for start in range(0, len(self.codes), QUERIES_AT_ONCE):
            a, b = self.within(self.codes[start : start + QUERIES_AT_ONCE], limit)
            a = a + start
            while True:
                low = np.minimum(label[a], label[b])
                if (label[a] == label[b]).all():
                    break
                np.minimum.at(label, label[a], low)
                np.minimum.at(label, label[b], low)
                while (label != label[label]).any():
                    label = label[label]
        return label
