"""Squared Euclidean distances between points with numeric and index-encoded categorical axes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sheafline.operators.matrices import (
    distance_factors,
    quick_squared_distances,
    squared_distances,
)

# Round off the low 16 bits of each distance (leaving 11 significant digits), so that mathematically
# equal distances tie instead of being ordered by floating-point error.
_NOISE = 1 << 16

_ESTIMATE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Metric:
    """A distance metric over numeric axes followed by axes that hold category codes.

    Each code represents a one-hot vector. The squared distance between two different codes is
    ``cost[a] + cost[b]``, the same as between their scaled one-hot vectors. Costs must be sorted
    ascending by code, so that the first code in a range gives a lower bound for that range.
    """

    numeric_axes: int
    level_costs: tuple[np.ndarray, ...] = ()

    @property
    def axes(self) -> int:
        """The number of dimensions of a point."""
        return self.numeric_axes + len(self.level_costs)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return row-wise squared distances. Results are deterministic across tasks."""
        return self._squared(left - right, left, right)

    def to_boxes(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the squared distance from each row to any point in its box."""
        return self._squared(
            points - np.minimum(np.maximum(points, low), high), points, low
        )

    def to_each(self, points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return pairwise squared distances to a few targets. Equal points yield identical rows."""
        numeric = slice(self.numeric_axes)
        squared = squared_distances(points[:, numeric], targets[:, numeric])
        return self._add_level_costs(squared, points, targets)

    def estimate(
        self, points: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate ``to_each`` with one matrix product, also returning per-row error bounds."""
        numeric = slice(self.numeric_axes)
        left = points[:, numeric] - targets[0, numeric]
        right = targets[:, numeric] - targets[0, numeric]
        squared = self._add_level_costs(
            quick_squared_distances(left, right), points, targets
        )
        magnitude = _squared_norms(left) + _squared_norms(right).max()
        for axis, cost in enumerate(self.level_costs, start=self.numeric_axes):
            magnitude += (
                cost[points[:, axis].astype(np.intp)]
                + cost[int(targets[:, axis].max())]
            )
        return squared, _ESTIMATE_TOLERANCE * magnitude

    def estimates(
        self, points: np.ndarray, targets: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the approximate distances of ``estimate`` in batches of ``batch_size`` rows."""
        numeric = slice(self.numeric_axes)
        costs = [*self._costs_by_code(points, targets)]
        left, right = distance_factors(
            points[:, numeric] - targets[0, numeric],
            targets[:, numeric] - targets[0, numeric],
        )
        right = right.T.copy()
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        ):
            squared = left[rows] @ right
            np.abs(squared, out=squared)
            for cost_matrix, code_indices in costs:
                squared += cost_matrix.take(code_indices[rows], axis=0)
            yield rows, squared

    def variances(self, points: np.ndarray) -> np.ndarray:
        """Return each axis's contribution to the mean squared distance from the centroid."""
        numeric_values = np.ascontiguousarray(
            (points - points[0])[:, : self.numeric_axes].T
        )
        axis_variances = list(numeric_values.var(axis=1))
        for axis, cost in enumerate(self.level_costs, start=self.numeric_axes):
            frequencies = np.bincount(
                points[:, axis].astype(np.intp), minlength=len(cost)
            ) / len(points)
            axis_variances.append(cost @ (frequencies * (1 - frequencies)))
        return np.array(axis_variances)

    def _add_level_costs(
        self, squared: np.ndarray, points: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        for cost_matrix, code_indices in self._costs_by_code(points, targets):
            squared += cost_matrix[code_indices]
        return squared

    def _costs_by_code(
        self, points: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each categorical axis's code-to-target cost matrix and each point's row in it."""
        for axis, cost in enumerate(self.level_costs, start=self.numeric_axes):
            codes, code_indices = np.unique(
                points[:, axis].astype(np.intp), return_inverse=True
            )
            target_codes = targets[:, axis].astype(np.intp)
            cost_matrix = (cost[codes, None] + cost[target_codes]) * (
                codes[:, None] != target_codes
            )
            yield cost_matrix, code_indices

    def _squared(
        self, deltas: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        squared = _squared_norms(deltas[:, : self.numeric_axes])
        for axis, cost in enumerate(self.level_costs, start=self.numeric_axes):
            codes = np.minimum([left[:, axis], right[:, axis]], len(cost) - 1).astype(
                np.intp
            )
            squared += cost[codes].sum(axis=0) * (deltas[:, axis] != 0)
        return ((squared.view(np.int64) + _NOISE // 2) & -_NOISE).view(np.float64)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
