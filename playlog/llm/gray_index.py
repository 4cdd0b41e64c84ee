"""A hierarchical index of 64-bit fingerprints for Hamming distance search.

Fingerprints that are adjacent in Gray order share most of their leading bits. Each node stores the
bits common to all fingerprints in its subtree, excluding those already stored by its ancestors. A
search accumulates the distance as it descends and prunes a subtree once the threshold is exceeded.
This follows the HA-Index of Tang et al. (EDBT 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 4

_PAIRS_PER_BATCH = 2**17


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


class GrayIndex:
    """A tree of fingerprints. ``levels`` holds the node patterns and masks, from leaves to root."""

    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        patterns = fingerprints[self._order]
        masks = ~np.zeros_like(patterns)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(patterns) > 1:
            starts = np.arange(0, len(patterns), FANOUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, starts)
            shared_mask = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, starts
            )
            self.levels.append(
                (patterns, masks & ~np.repeat(shared_mask, FANOUT)[: len(masks)])
            )
            patterns, masks = shared_ones, shared_mask
        self.levels.append((patterns, masks))

    def close_pairs(
        self, max_distance: int, fixed: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unique index pairs within ``max_distance`` that match on the ``fixed`` bits."""
        fingerprints = self.levels[0][0]
        all_indices = np.arange(len(fingerprints))
        stack = [
            (
                len(self.levels) - 1,
                all_indices,
                all_indices * 0,
                np.zeros(len(all_indices), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            if len(queries) > _PAIRS_PER_BATCH:
                halves = (
                    np.array_split(column, 2) for column in (queries, nodes, distances)
                )
                stack.extend((level, *half) for half in zip(*halves))
                continue
            patterns, masks = self.levels[level]
            diff_bits = (fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            has_later_leaves = (nodes + 1) * FANOUT**level > queries + 1
            is_candidate = (
                (distances <= max_distance)
                & (diff_bits & np.uint64(fixed) == 0)
                & has_later_leaves
            )
            queries, nodes, distances = (
                queries[is_candidate],
                nodes[is_candidate],
                distances[is_candidate],
            )
            if level == 0:
                yield self._order[queries], self._order[nodes]
            elif len(queries):
                children = nodes[:, None] * FANOUT + np.arange(FANOUT)
                in_bounds = children < len(self.levels[level - 1][0])
                parents = np.nonzero(in_bounds)[0]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )

    def roots(self, max_distance: int, fixed: int = 0) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component of close pairs."""
        roots = np.arange(len(self._order))
        for left, right in self.close_pairs(max_distance, fixed):
            while (is_unmerged := roots[left] != roots[right]).any():
                left = roots[left[is_unmerged]]
                right = roots[right[is_unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, compressed_roots := roots[roots]):
                    roots = compressed_roots
        return roots
