"""KD-trees over integer-valued vectors, for exact maximum inner product search.

Vectors are stored as float64, which can represent any integer obtained by rounding a double.
Scores are int64 and saturate at the limits of that range on overflow.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_MAX_EXACT_INTEGER = 2.0**53


def norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector, inflated slightly to cover rounding error."""
    with np.errstate(over="ignore"):
        return np.sqrt(np.square(vectors).sum(axis=-1)) * (1 + 1e-9)


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each row of ``left`` with each row of ``right``."""
    with np.errstate(over="ignore", invalid="ignore"):
        if np.abs(left).max() * np.abs(right).sum(axis=1).max() < _MAX_EXACT_INTEGER:
            return (left @ right.T).astype(np.int64)
        is_exact = np.abs(left) @ np.abs(right).T < _MAX_EXACT_INTEGER
        scores = np.where(is_exact, left @ right.T, 0).astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    for row in np.flatnonzero(~is_exact.all(axis=1)):
        exact_scores = to_python_ints(right[~is_exact[row]]) @ to_python_ints(left[row])
        scores[row, ~is_exact[row]] = np.clip(exact_scores, LOWEST, HIGHEST)
    return scores


class BoundingBoxes(NamedTuple):
    """The minimum bounding box, maximum norm and minimum id of each group of vectors."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    least_id: np.ndarray

    def bounds(self, queries: np.ndarray, box_slice: slice = slice(None)) -> np.ndarray:
        """Return a score upper bound per query and box: the lower of its corner and norm bounds."""
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        corner_bound = _exact_inner_products(
            signed, np.hstack([self.high[box_slice], self.low[box_slice]])
        )
        with np.errstate(over="ignore", invalid="ignore"):
            norm_bound = np.outer(norm_upper_bounds(queries), self.length[box_slice])
            return np.where(
                norm_bound < corner_bound, norm_bound.astype(np.int64), corner_bound
            )


def outranks_kth(
    scores: np.ndarray, ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray
) -> np.ndarray:
    """Return whether each candidate outranks the kth result, by higher score, then smaller id."""
    return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))


class TopKCandidates:
    """The running top k for each query, with the number of pairs evaluated in ``scored``.

    All k slots are initialized to the query's floor: the score and id a candidate must outrank.
    """

    def __init__(self, floor_scores: np.ndarray, floor_ids: np.ndarray, k: int):
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.scored = 0

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each candidate outranks the current kth result of its query."""
        return outranks_kth(
            scores, ids, self.scores[query_indices, -1], self.ids[query_indices, -1]
        )

    def admit(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(updated, k)])
        scores = np.concatenate([scores, self.scores[updated].ravel()])
        ids = np.concatenate([ids, self.ids[updated].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]


def split_at_median(
    ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> tuple[int, list[np.ndarray]]:
    """Return the widest dimension of ``rows`` and their halves along it; ``ids`` break ties."""
    points = vectors[rows]
    with np.errstate(over="ignore"):
        split_dim = int(np.ptp(points, axis=0).argmax())
    return split_dim, np.array_split(
        rows[np.lexsort((ids[rows], points[:, split_dim]))], 2
    )


@dataclass(frozen=True)
class KDTree:
    """A KD-tree that stores its vectors in leaf order, with the leaf offsets in ``cuts``.

    ``boxes`` is laid out as a complete binary tree, in which node n has children 2n+1 and 2n+2.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cuts: np.ndarray
    boxes: BoundingBoxes

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> KDTree:
        """Split at the median of the widest dimension until no leaf exceeds ``leaf_rows``."""
        level = nodes = [np.arange(len(ids))]
        while len(level[0]) > max(leaf_rows, 2):
            level = [
                half
                for rows in level
                for half in split_at_median(ids, vectors, rows)[1]
            ]
            nodes = nodes + level
        norms = norm_upper_bounds(vectors)
        node_stats = [
            (points.min(axis=0), points.max(axis=0), norms[rows].max(), ids[rows].min())
            for rows in nodes
            for points in [vectors[rows]]
        ]
        order = np.concatenate(level)
        leaf_offsets = np.cumsum([0, *map(len, level)])
        return cls(
            ids[order],
            vectors[order],
            leaf_offsets,
            BoundingBoxes(*map(np.array, zip(*node_stats))),
        )

    def to_bytes(self) -> bytes:
        with io.BytesIO() as buffer:
            np.savez(buffer, self.ids, self.vectors, self.cuts, *self.boxes)
            return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KDTree:
        ids, vectors, leaf_offsets, *boxes = np.load(io.BytesIO(data)).values()
        return cls(ids, vectors, leaf_offsets, BoundingBoxes(*boxes))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKCandidates
    ) -> None:
        """Update ``top_k`` with vectors that outrank a query's kth result, excluding self-matches.

        Queries traverse the tree as a batch, visiting the node with the highest upper bound first.
        A node is pruned for a query as soon as its bound cannot outrank that query's kth result.
        """
        first_leaf = len(self.cuts) - 2
        heap = [
            (0, 0, np.arange(len(queries)), self.boxes.bounds(queries, slice(1))[:, 0])
        ]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[top_k.beaten_by(active, bounds, self.boxes.least_id[node])]
            if not len(active):
                continue
            if node < first_leaf:
                child_bounds = self.boxes.bounds(
                    queries[active], slice(2 * node + 1, 2 * node + 3)
                )
                for child, bounds in enumerate(child_bounds.T, start=2 * node + 1):
                    heapq.heappush(heap, (~bounds.max(), child, active, bounds))
                continue
            rows = slice(*self.cuts[node - first_leaf :][:2])
            ids = self.ids[rows]
            scores = _exact_inner_products(queries[active], self.vectors[rows])
            is_candidate = top_k.beaten_by(active[:, None], scores, ids)
            query_idx, row_idx = np.nonzero(
                is_candidate & (query_ids[active, None] != ids)
            )
            top_k.admit(active[query_idx], scores[query_idx, row_idx], ids[row_idx])
            top_k.scored += scores.size
