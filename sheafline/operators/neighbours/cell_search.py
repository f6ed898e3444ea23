"""Task-local nearest-neighbour search within a single cell."""

from dataclasses import replace
from typing import NamedTuple

import numpy as np

from sheafline.operators.matrices import positions_by_key, slices
from sheafline.operators.neighbours.cells import (
    CellContents,
    CellRouter,
    CellTree,
    Queries,
)
from sheafline.operators.neighbours.metric import Metric

# Each cell is subdivided into patches small enough for brute-force search.
_PATCH_POINTS = 400
_QUERIES_AT_ONCE = 8_192
_QUERIES_PER_PRODUCT = 512
_MAX_PENDING_MATCHES = 2_000_000
_LABEL_SETS = 64
_PROBE_STRIDE = 8


class Matches(NamedTuple):
    """Pairs of query and cell point indices, with their squared distances."""

    query: np.ndarray
    point: np.ndarray
    squared_distance: np.ndarray

    @classmethod
    def concatenate(cls, batches: list["Matches"]) -> "Matches":
        """Concatenate batches of matches, preserving order."""
        empty = cls(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        return cls(*map(np.concatenate, zip(empty, *batches)))

    def take(self, rows: np.ndarray) -> "Matches":
        """Select matches by index or boolean mask."""
        return Matches(*(column[rows] for column in self))

    def ranking(self) -> np.ndarray:
        """Return the indices that sort the matches by query, distance and point.

        A single sort on the query and the high bits of the distance orders nearly all matches;
        only ties need a full comparison.
        """
        coarse_key = self.query << 32 | self.squared_distance.view(np.int64) >> 31
        order = np.argsort(coarse_key)
        is_duplicate = np.diff(coarse_key[order], prepend=-1, append=-1) == 0
        tied = order[is_tied := is_duplicate[:-1] | is_duplicate[1:]]
        order[is_tied] = tied[
            np.lexsort(
                (self.point[tied], self.squared_distance[tied], coarse_key[tied])
            )
        ]
        return order


class CellSearch:
    """Exact nearest-neighbour search. Points must be sorted by id so ties resolve to the lower id.

    With ``by_label``, frequent labels get separate patches, which queries with that label can skip.
    """

    def __init__(
        self,
        points: np.ndarray,
        labels: np.ndarray,
        metric: Metric,
        query_count: int,
        by_label: bool = False,
    ):
        self._points = points
        self._labels = labels
        self._metric = metric
        # Small patches are not worth the build cost when there are few queries.
        patch_scale = max(1.0, len(points) / query_count) ** 0.5
        set_ids = (
            label_sets(labels, _LABEL_SETS)
            if by_label
            else np.zeros(len(points), np.intp)
        )
        tree = _build_patch_tree(points, set_ids, metric, _PATCH_POINTS * patch_scale)
        patches = tree.locate(np.column_stack([points, set_ids]))
        self._patches = [members for _, members in positions_by_key(patches)]
        patch_stats = [
            (
                len(members),
                points[members].min(axis=0),
                points[members].max(axis=0),
                labels[members].min(),
                labels[members].max(),
            )
            for members in self._patches
        ]
        self._router = CellRouter(
            tree, CellContents(*map(np.array, zip(*patch_stats))), metric
        )

    def by_patch(self) -> np.ndarray:
        """Return the point indices ordered by patch, for spatial locality."""
        return np.concatenate(self._patches)

    def nearest(self, queries: Queries, count: int) -> Matches:
        """Find each query's ``count`` nearest points within its radius, sorted by query and distance.

        Radii are tightened in place to prune the search in other cells. Labelled queries share the
        minimum radius for their label, since only the closest pair per label is needed.
        """
        first_patches = self._router.first_cells(queries, count)
        probes = _select_probe_queries(queries)
        for patch, rows in positions_by_key(first_patches[probes]):
            if len(self._patches[patch]) >= count:
                for chunk in slices(probes[rows], _QUERIES_PER_PRODUCT):
                    squared, error = self._estimate(queries, chunk, patch)
                    _tighten_radii(
                        queries,
                        chunk,
                        np.partition(squared, count - 1)[:, count - 1] + error,
                    )
        _propagate_label_radii(queries)
        order = np.argsort(first_patches, kind="stable")
        batches = [
            self._search(queries, rows, count)
            for rows in slices(order, _QUERIES_AT_ONCE)
        ]
        _propagate_label_radii(queries)
        return _merge_matches_by_query(batches, queries)

    def _search(self, queries: Queries, rows: np.ndarray, count: int) -> Matches:
        query_idx, patches = self._router.reached_cells(queries.take(rows))
        pending, pending_size = [], 0
        for patch, indices in positions_by_key(patches):
            for chunk in slices(rows[query_idx[indices]], _QUERIES_PER_PRODUCT):
                pending.append(self._within_radius(queries, chunk, patch))
                pending_size += len(pending[-1].query)
                if pending_size > _MAX_PENDING_MATCHES:
                    pending = [_keep_nearest(queries, pending, count)]
                    pending_size = 0
        return _keep_nearest(queries, pending, count)

    def _within_radius(self, queries: Queries, rows: np.ndarray, patch: int) -> Matches:
        squared, error = self._estimate(queries, rows, patch)
        limits = np.minimum(
            queries.squared_radii[rows] + error, np.finfo(np.float64).max
        )
        row, column = np.divmod(
            np.flatnonzero(squared <= limits[:, None]), squared.shape[1]
        )
        query_idx = rows[row]
        point_idx = self._patches[patch][column]
        pairs = queries.points.take(query_idx, axis=0), self._points.take(
            point_idx, axis=0
        )
        return Matches(query_idx, point_idx, self._metric.between(*pairs))

    def _estimate(self, queries: Queries, rows: np.ndarray, patch: int):
        members = self._patches[patch]
        squared, error = self._metric.estimate(
            queries.points[rows], self._points[members]
        )
        if queries.labels is not None:
            if np.ptp(labels := self._labels[members]):
                np.putmask(squared, queries.labels[rows, None] == labels, np.inf)
            else:
                squared[queries.labels[rows] == labels[0]] = np.inf
        return squared, error


def label_sets(labels: np.ndarray, max_sets: int) -> np.ndarray:
    """Map labels to at most ``max_sets`` set ids: one per frequent label and one for the rest."""
    _, label_idx, counts = np.unique(labels, return_inverse=True, return_counts=True)
    is_frequent = counts * max_sets > len(labels)
    return np.where(is_frequent, np.cumsum(is_frequent) - 1, is_frequent.sum())[
        label_idx
    ]


def _build_patch_tree(
    points: np.ndarray, set_ids: np.ndarray, metric: Metric, size: float
) -> CellTree:
    """Build a tree that splits by label set first and expects the set id as an extra axis."""
    set_coords = np.arange(set_ids.max() + 1.0)[:, None]
    set_tree = CellTree.grow(set_coords, Metric(1), 1)
    subtrees = (
        CellTree.grow(points[members], metric, size)
        for _, members in positions_by_key(set_ids)
    )
    return replace(set_tree, axis=set_tree.axis + metric.axes).graft(
        zip(set_tree.locate(set_coords), subtrees)
    )


def _select_probe_queries(queries: Queries) -> np.ndarray:
    """Select the queries used to compute initial radii. A sample suffices when radii are shared."""
    rows = np.arange(len(queries.points))
    if queries.labels is None:
        return rows
    return np.union1d(
        rows[::_PROBE_STRIDE], np.unique(queries.labels, return_index=True)[1]
    )


def _merge_matches_by_query(batches: list[Matches], queries: Queries) -> Matches:
    """Merge batches in query order, keeping only the matches within each query's radius.

    Batches must be sorted and have no queries in common. The input list is emptied.
    """
    counts = np.zeros(len(queries.points), np.intp)
    for i, batch in enumerate(batches):
        batches[i] = batch.take(
            batch.squared_distance <= queries.squared_radii[batch.query]
        )
        np.add.at(counts, batches[i].query, 1)
    starts = np.cumsum(counts) - counts
    points = np.empty(counts.sum(), np.intp)
    squared = np.empty(counts.sum())
    while batches:
        query, *values = batches.pop()
        output_idx = (
            starts[query] + np.arange(len(query)) - np.searchsorted(query, query)
        )
        points[output_idx], squared[output_idx] = values
    return Matches(np.repeat(np.arange(len(counts)), counts), points, squared)


def _keep_nearest(queries: Queries, batches: list[Matches], count: int) -> Matches:
    matches = Matches.concatenate(batches)
    order = matches.ranking()
    match_counts = np.bincount(matches.query)
    rank = np.arange(len(order)) - np.repeat(
        np.cumsum(match_counts) - match_counts, match_counts
    )
    kth_nearest = matches.take(order[rank == count - 1])
    _tighten_radii(queries, kth_nearest.query, kth_nearest.squared_distance)
    return matches.take(order[rank < count])


def _tighten_radii(queries: Queries, rows: np.ndarray, bounds: np.ndarray) -> None:
    queries.squared_radii[rows] = np.minimum(queries.squared_radii[rows], bounds)


def _propagate_label_radii(queries: Queries) -> None:
    if queries.labels is not None:
        labels, label_idx = np.unique(queries.labels, return_inverse=True)
        min_radii = np.full(len(labels), np.inf)
        np.minimum.at(min_radii, label_idx, queries.squared_radii)
        queries.squared_radii[:] = min_radii[label_idx]
