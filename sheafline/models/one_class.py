"""A one-class support vector machine with a Gaussian kernel (Scholkopf et al. 2001).

The dual problem is solved over micro-clusters of all points, with each cluster's weight bounded in
proportion to its size. Micro-clusters are much narrower than the kernel and isolated points form
their own clusters, so the boundary approximates the exact SVM without a full pairwise kernel.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from sheafline.models.convergence import iterate_with_limit
from sheafline.operators.matrices import (
    Blocks,
    apply_to_points,
    slices,
    squared_distances,
    stable_product,
)
from sheafline.operators.micro_clusters import build_micro_clusters

_TOLERANCE = 1e-7
_MAX_STEPS = 200_000


@dataclass(frozen=True)
class KernelBoundary:
    """The decision boundary ``sum(weights * exp(-gamma * ||x - support||^2)) = offset``."""

    supports: np.ndarray
    weights: np.ndarray
    gamma: float
    offset: float

    def score(self, point: Column | str) -> Column:
        """Return an anomaly score that is positive outside the boundary and grows with distance."""
        # The kernel's exponent is linear in a point's coordinates, its squared norm and 1.
        norms = (self.supports**2).sum(axis=1)
        coefficients = -self.gamma * np.vstack(
            [-2 * self.supports.T, np.ones(len(norms)), norms]
        )

        def score_points(points: np.ndarray) -> np.ndarray:
            augmented = np.column_stack(
                [points, (points**2).sum(axis=1), np.ones(len(points))]
            )
            kernels = (
                np.exp(stable_product(chunk, coefficients))
                for chunk in slices(augmented, 32)
            )
            return self.offset - np.concatenate(
                [stable_product(k, self.weights) for k in kernels]
            )

        return apply_to_points(score_points, point)


def fit_one_class_svm(
    blocks: Blocks, outlier_fraction: float, micro_clusters: int = 2_048
) -> KernelBoundary:
    """Fit a boundary that encloses all but ``outlier_fraction`` (nu) of the points.

    The kernel's gamma is ``1 / (feature count * variance)``, with the variance taken over all
    coordinates. More ``micro_clusters`` approximate the exact boundary better, at quadratic cost.
    """
    clusters = build_micro_clusters(blocks, micro_clusters)
    centres = clusters["centre"].copy()
    fractions = clusters["weight"] / clusters["weight"].sum()
    overall_mean = fractions @ centres.mean(axis=1)
    squared_offsets = ((centres - overall_mean) ** 2).sum(axis=1)
    gamma = 1 / (
        float(fractions @ (squared_offsets + clusters["scatter"] / clusters["weight"]))
        or 1.0
    )
    kernel = np.exp(-gamma * squared_distances(centres, centres))
    weights = _solve_dual(kernel, fractions / outlier_fraction)
    is_support = weights > 0
    return KernelBoundary(
        centres[is_support],
        weights[is_support],
        gamma,
        float((kernel[is_support] @ weights).max()),
    )


def _solve_dual(kernel: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minimise ``w' K w`` subject to ``0 <= w <= bounds`` and ``sum(w) = 1``.

    Uses sequential minimal optimisation (SMO), updating two weights at a time.
    """
    density_order = np.argsort(kernel @ bounds)
    weights = np.zeros(len(bounds))
    weights[density_order] = np.diff(
        np.minimum(np.cumsum(bounds[density_order]), 1), prepend=0
    )
    density = kernel @ weights
    for _ in iterate_with_limit(_MAX_STEPS, "the one-class boundary"):
        target = np.where(weights < bounds, density, np.inf).argmin()
        violation = np.where(weights > 0, density - density[target], 0).clip(0)
        if violation.max() < _TOLERANCE:
            break
        curvature = np.maximum(2 - 2 * kernel[target], 1e-12)
        source = (violation**2 / curvature).argmax()
        step = min(
            violation[source] / curvature[source],
            weights[source],
            bounds[target] - weights[target],
        )
        weights[target] += step
        weights[source] -= step
        density += step * (kernel[target] - kernel[source])
    return weights
