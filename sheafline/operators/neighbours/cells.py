"""A k-d tree that partitions space into cells, to route points to tasks and prune searches."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sheafline.operators.matrices import slices
from sheafline.operators.neighbours.metric import Metric

# A query can overlap any number of bounding boxes, so (query, box) pairs are evaluated in batches.
_PAIR_BATCH_SIZE = 8_192


class Queries(NamedTuple):
    """Query points for a neighbour search, each with its own squared search radius.

    If ``labels`` is set, a query only matches neighbours whose label differs from its own.
    """

    points: np.ndarray
    squared_radii: np.ndarray
    labels: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> "Queries":
        """Return the queries at the given indices."""
        return Queries(*(None if field is None else field[rows] for field in self))


@dataclass(frozen=True)
class CellTree:
    """Array-backed k-d tree. Node ``i`` routes to ``left[i]`` if ``point[axis[i]] <= cut[i]``, else
    to ``left[i] + 1``. Leaves (``left == 0``) are the cells, numbered in node order."""

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def single_cell(cls) -> "CellTree":
        """Return a tree with one cell and no splits."""
        return cls(np.zeros(1, np.intp), np.zeros(1), np.zeros(1, np.intp))

    @classmethod
    def grow(cls, points: np.ndarray, metric: Metric, cell_size: float) -> "CellTree":
        """Split on the highest-variance axis until each cell has at most ``cell_size`` points.

        Splitting at the mean, not the median, isolates long tails quickly and keeps dense cells
        compact.
        """
        node_points, nodes = [points], []
        while len(nodes) < len(node_points):
            subset, node_points[len(nodes)] = node_points[len(nodes)], None
            variances = (
                metric.variances(subset) if len(subset) > cell_size else np.zeros(1)
            )
            if not variances.any():
                nodes.append((0, 0.0, 0))
                continue
            axis = variances.argmax()
            values = subset[:, axis]
            threshold = min(
                max(values.mean(), values.min()), np.nextafter(values.max(), -np.inf)
            )
            nodes.append((axis, threshold, len(node_points)))
            node_points += [subset[values <= threshold], subset[values > threshold]]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def leaves(self) -> np.ndarray:
        """The node index of each cell."""
        return np.flatnonzero(self.left == 0)

    def graft(self, subtrees: Iterable[tuple[int, "CellTree"]]) -> "CellTree":
        """Return a new tree with the given cells replaced by their subtrees."""
        axes = [self.axis.copy()]
        thresholds = [self.cut.copy()]
        left_children = [self.left.copy()]
        leaves, num_nodes = self.leaves, len(self.left)
        for cell, subtree in subtrees:
            left = np.where(subtree.left > 0, subtree.left + num_nodes - 1, 0)
            for chunks, values in (
                (axes, subtree.axis),
                (thresholds, subtree.cut),
                (left_children, left),
            ):
                chunks[0][leaves[cell]] = values[0]
                chunks.append(values[1:])
            num_nodes += len(left) - 1
        return CellTree(*map(np.concatenate, (axes, thresholds, left_children)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        nodes = np.zeros(len(points), np.intp)
        active_rows = np.arange(len(points))
        while len(active_rows := active_rows[self.left[nodes[active_rows]] > 0]):
            parents = nodes[active_rows]
            nodes[active_rows] = self.left[parents] + (
                points[active_rows, self.axis[parents]] > self.cut[parents]
            )
        return np.searchsorted(self.leaves, nodes)

    def fold(self, cell_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-cell values bottom-up with ``combine``, returning one value per node."""
        values = np.empty((len(self.left), *cell_values.shape[1:]), cell_values.dtype)
        values[self.leaves] = cell_values
        levels, level = [], np.zeros(1, np.intp)
        while len(level := level[self.left[level] > 0]):
            levels.append(level)
            level = np.concatenate([self.left[level], self.left[level] + 1])
        for level in reversed(levels):
            values[level] = combine(
                values[self.left[level]], values[self.left[level] + 1]
            )
        return values


class CellContents(NamedTuple):
    """Per-cell statistics: point count, bounding box and label range."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    lowest_label: np.ndarray
    highest_label: np.ndarray

    @classmethod
    def empty(cls, num_cells: int, num_axes: int) -> "CellContents":
        """Return statistics for empty cells, with inverted ranges that have no effect on merges."""
        low = np.full((num_cells, num_axes), np.inf)
        label = np.full(num_cells, np.iinfo(np.int64).max)
        return cls(np.zeros(num_cells, np.int64), low, -low, label, -label)

    def merged(self, target_cells: np.ndarray) -> "CellContents":
        """Return the statistics after merging each cell ``i`` into ``target_cells[i]``."""
        result = CellContents.empty(target_cells.max() + 1, self.low.shape[1])
        for totals, values, combine in zip(
            result, self, [np.add, *[np.minimum, np.maximum] * 2]
        ):
            combine.at(totals, target_cells, values)
        return result


class CellRouter:
    """Routes queries to the cells they must search, based on the cells' bounding boxes."""

    def __init__(self, tree: CellTree, contents: CellContents, metric: Metric):
        self._left = tree.left
        self._leaves = tree.leaves
        self._metric = metric
        self._fullest_cell = tree.fold(contents.size, np.maximum)
        self._low = tree.fold(contents.low, np.minimum)
        self._high = tree.fold(contents.high, np.maximum)
        self._label = tree.fold(contents.lowest_label, np.minimum)
        self._is_mixed = self._label != tree.fold(contents.highest_label, np.maximum)

    def first_cells(self, queries: Queries, count: int) -> np.ndarray:
        """Return a nearby starting cell per query, with at least ``count`` points if possible."""
        min_size = min(count, self._fullest_cell[0])
        nodes = np.zeros(len(queries.points), np.intp)
        is_eligible = self._fullest_cell >= min_size
        for active_rows in slices(np.arange(len(nodes)), _PAIR_BATCH_SIZE):
            while len(active_rows := active_rows[self._left[nodes[active_rows]] > 0]):
                left = self._left[nodes[active_rows]]
                left_distance, right_distance = (
                    np.where(
                        is_eligible[child],
                        self._gaps(queries, active_rows, child),
                        np.inf,
                    )
                    for child in (left, left + 1)
                )
                nodes[active_rows] = left + (right_distance < left_distance)
        return np.searchsorted(self._leaves, nodes)

    def reached_cells(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Return (query index, cell) pairs where the cell may hold a match within the radius."""
        rows = np.arange(len(queries.points))
        stack = [(rows, np.zeros_like(rows))]
        matched_rows = []
        matched_nodes = []
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(rows, 2), np.array_split(nodes, 2))
                continue
            distances = self._gaps(queries, rows, nodes)
            in_range = np.flatnonzero(
                (distances <= queries.squared_radii[rows]) & (distances < np.inf)
            )
            rows, nodes = rows[in_range], nodes[in_range]
            left = self._left[nodes]
            matched_rows.append(rows[left == 0])
            matched_nodes.append(nodes[left == 0])
            rows, left = rows[left > 0], left[left > 0]
            if len(rows):
                stack.append(
                    (np.concatenate([rows, rows]), np.concatenate([left, left + 1]))
                )
        return np.concatenate(matched_rows), np.searchsorted(
            self._leaves, np.concatenate(matched_nodes)
        )

    def clearances(self, points: np.ndarray, cell: int) -> np.ndarray:
        """Return lower bounds on the squared distance from points in ``cell`` to any other cell."""
        node = self._leaves[cell]
        squared = np.full(len(points), np.inf)
        while node:
            sibling = node + 1 if node % 2 else node - 1
            box = (
                np.broadcast_to(bound[sibling], points.shape)
                for bound in (self._low, self._high)
            )
            squared = np.minimum(squared, self._metric.to_boxes(points, *box))
            node = (self._left == min(node, sibling)).argmax()
        return squared

    def _gaps(
        self, queries: Queries, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances to node bounding boxes, or infinity where no point can match."""
        low = self._low.take(nodes, axis=0)
        high = self._high.take(nodes, axis=0)
        distances = self._metric.to_boxes(queries.points.take(rows, axis=0), low, high)
        if queries.labels is not None:
            distances[
                ~self._is_mixed[nodes] & (self._label[nodes] == queries.labels[rows])
            ] = np.inf
        return distances
