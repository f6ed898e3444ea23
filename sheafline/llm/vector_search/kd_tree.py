"""A KD-tree for batched queries over one shard of integer vectors."""

import heapq
from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

# Doubles represent integers exactly up to 2**53; half that allows for rounding error in the bound.
_EXACT_FLOAT_LIMIT = 2.0**52


@dataclass(frozen=True)
class _Node:
    """Rows ``start:stop`` of the reordered shard and their minimum bounding box."""

    start: int
    stop: int
    low: np.ndarray
    high: np.ndarray
    least_id: int
    children: tuple["_Node", ...]


class TopKResults:
    """Tracks each query's current top ``k`` rows and the (score, id) threshold for new entries."""

    def __init__(self, k: int, thresholds: np.ndarray, threshold_ids: np.ndarray):
        self.floors = thresholds.copy()
        self.floor_ids = threshold_ids.copy()
        self.scores, self.ids = np.zeros((2, len(thresholds), k), np.int64)
        self.filled = np.zeros((len(thresholds), k), bool)
        self.rows_scored = 0

    def admit(self, query_idx: np.ndarray, scores: np.ndarray, ids) -> np.ndarray:
        """Return a mask of the scores (one row per query) that meet the query's top-k threshold."""
        thresholds = self.floors[query_idx, None]
        threshold_ids = self.floor_ids[query_idx, None]
        return (scores > thresholds) | ((scores == thresholds) & (ids <= threshold_ids))

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge (query index, score, id) triples into the results and update the thresholds."""
        updated = np.unique(query_idx)
        rows, ranks = np.nonzero(self.filled[updated])
        query_idx = np.concatenate([query_idx, updated[rows]])
        scores = np.concatenate([scores, self.scores[updated[rows], ranks]])
        ids = np.concatenate([ids, self.ids[updated[rows], ranks]])
        order = np.lexsort((ids, ~scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        in_top_k = ranks < self.ids.shape[1]
        slots = query_idx[order[in_top_k]], ranks[in_top_k]
        self.scores[slots], self.ids[slots] = (
            scores[order[in_top_k]],
            ids[order[in_top_k]],
        )
        self.filled[slots] = True
        full = updated[self.filled[updated, -1]]
        self.floors[full], self.floor_ids[full] = (
            self.scores[full, -1],
            self.ids[full, -1],
        )


class KdTree:
    """Recursively splits a shard at the median of its widest dimension, down to the leaf size."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._leaf_rows = leaf_rows
        self._root = self._split(0, len(ids))

    def search(
        self, query_ids: np.ndarray, vectors: np.ndarray, top_k: TopKResults
    ) -> None:
        """Update ``top_k`` with each query's best matches, excluding rows with the query's own id.

        Nodes are visited best-first, by mean upper bound over their active queries. A node is
        pruned for a query once nothing in its bounding box can beat that query's k-th result.
        """
        signed_parts = np.hstack([np.minimum(vectors, 0), np.maximum(vectors, 0)])
        heap: list[tuple] = []

        def enqueue(node: _Node, query_idx: np.ndarray) -> None:
            corners = np.concatenate([node.low, node.high])[None]
            upper_bounds = inner_products(signed_parts[query_idx], corners)
            heapq.heappush(
                heap, (-upper_bounds.mean(), node.start, node, query_idx, upper_bounds)
            )

        enqueue(self._root, np.arange(len(vectors)))
        while heap:
            *_, node, query_idx, upper_bounds = heapq.heappop(heap)
            query_idx = query_idx[
                top_k.admit(query_idx, upper_bounds, node.least_id)[:, 0]
            ]
            if not len(query_idx):
                continue
            for child in node.children:
                enqueue(child, query_idx)
            if not node.children:
                ids = self._ids[node.start : node.stop]
                scores = inner_products(
                    vectors[query_idx], self._vectors[node.start : node.stop]
                )
                eligible = top_k.admit(query_idx, scores, ids) & (
                    ids != query_ids[query_idx, None]
                )
                rows, columns = np.nonzero(eligible)
                top_k.add(query_idx[rows], scores[rows, columns], ids[columns])
                top_k.rows_scored += scores.size

    def _split(self, start: int, stop: int) -> _Node:
        ids = self._ids[start:stop]
        vectors = self._vectors[start:stop]
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        children = ()
        if len(ids) > self._leaf_rows:
            widths = high.astype(float) - low
            mid = len(ids) // 2
            # Split identical vectors by id so that tie-breaking prunes all but their first leaf.
            order = np.argpartition(
                vectors[:, widths.argmax()] if widths.any() else ids, mid
            )
            ids[:], vectors[:] = ids[order], vectors[order]
            children = self._split(start, start + mid), self._split(start + mid, stop)
        return _Node(start, stop, low, high, ids.min(), children)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows, clamped to the int64 range."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    needs_bigint = (
        np.abs(left_floats) @ np.abs(right_floats).max(axis=0) >= _EXACT_FLOAT_LIMIT
    )
    left_floats[needs_bigint] = 0
    products = (left_floats @ right_floats.T).astype(np.int64)
    if needs_bigint.any():
        exact = left[needs_bigint].astype(object) @ right.T.astype(object)
        products[needs_bigint] = np.clip(exact, LOWEST, _HIGHEST)
    return products
