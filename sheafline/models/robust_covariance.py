"""Outlier-robust location and covariance using the minimum covariance determinant (MCD).

Uses the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit to the points
closest under the current fit until the determinant stops decreasing. Two initial estimates come
from C-steps within each block, and a third is the empirical covariance. A global C-step is a single
pass that sums moments per distance bin, then combines the closest bins into the new fit.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sheafline.models.convergence import iterate_with_limit
from sheafline.operators.matrices import Blocks, apply_to_points, stable_product
from sheafline.operators.quantiles import exact_quantile

# The median and the 97.5% quantile of the chi-squared distribution, by degrees of freedom.
_CHI_SQUARED = {
    1: (0.4549, 5.0239),
    2: (1.3863, 7.3778),
    3: (2.3660, 9.3484),
    4: (3.3567, 11.1433),
    5: (4.3515, 12.8325),
    6: (5.3481, 14.4494),
    7: (6.3458, 16.0128),
    8: (7.3441, 17.5345),
    9: (8.3428, 19.0228),
    10: (9.3418, 20.4832),
}

# Bin edges as multiples of the previous cut-off distance. They are densest around 1, so as the fit
# converges, the bin containing the new cut-off narrows to individual points.
_BAND_EDGES = np.exp(1e-6 * np.sinh(np.linspace(-18, 18, 1_023)))

# The determinant can plateau before decreasing again, so the tolerance must be very small.
_TOLERANCE = 1e-5
_MAX_STEPS = 100


@dataclass(frozen=True)
class Ellipsoid:
    """A centre and the whitening matrix that maps its covariance ellipsoid onto the unit sphere."""

    centre: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, moments: np.ndarray) -> "Ellipsoid":
        """Build an ellipsoid from summed outer products of points augmented with a trailing 1."""
        centre = moments[-1, :-1] / moments[-1, -1]
        covariance = moments[:-1, :-1] / moments[-1, -1] - np.outer(centre, centre)
        variances, eigenvectors = np.linalg.eigh(covariance)
        has_variance = variances > 1e-12 * max(variances[-1], 1.0)
        whitening = eigenvectors[:, has_variance] / np.sqrt(variances[has_variance])
        return cls(centre, whitening, float(np.log(variances[has_variance]).sum()))

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return squared Mahalanobis distances, ignoring zero-variance directions."""
        whitened = stable_product(points - self.centre, self.whitening)
        return np.einsum("ij,ij->i", whitened, whitened)

    def score(self, point: Column | str) -> Column:
        """Return the squared Mahalanobis distance as a column."""
        return apply_to_points(self.squared_distances, point)


def fit_robust_ellipsoid(
    points_df: DataFrame, blocks: Blocks, support_fraction: float
) -> Ellipsoid:
    """Fit a reweighted MCD to robustly scaled points, given as a ``point`` column and as blocks.

    The raw fit to the most concentrated ``support_fraction`` of the points underestimates the
    covariance, so it is only used to select inliers. The result is their mean and covariance.
    """
    raw_fit = _run_c_steps(blocks, support_fraction)
    median = exact_quantile(
        points_df.select(raw_fit.score(col("point")).alias("d")), "d", 0.5
    )
    chi2_median, chi2_cutoff = _CHI_SQUARED[len(raw_fit.centre)]
    cutoff = max(median * chi2_cutoff / chi2_median, np.finfo(float).tiny)
    return Ellipsoid.of(
        blocks.total(
            lambda chunk: _moments(chunk[raw_fit.squared_distances(chunk) < cutoff])
        )
    )


def _run_c_steps(blocks: Blocks, support_fraction: float) -> Ellipsoid:
    """Run C-steps from three initial estimates and return the fit with the smallest determinant.

    The estimates can converge to different local optima.
    """
    initial_moments = blocks.aggregate(
        lambda block: _initial_block_moments(block, support_fraction), sum
    )
    fits = [Ellipsoid.of(moments) for moments in initial_moments]
    edges = [len(fit.centre) * _BAND_EDGES for fit in fits]
    active = list(range(len(fits)))

    def compute_bin_moments(block: np.ndarray) -> np.ndarray:
        return np.stack([_moments_by_band(block, fits[i], edges[i]) for i in active])

    for _ in iterate_with_limit(_MAX_STEPS, "the robust covariance"):
        prev_log_dets = [fit.log_determinant for fit in fits]
        for i, moments in zip(active, blocks.aggregate(compute_bin_moments, sum)):
            counts = moments[:, -1, -1]
            remaining = _support_size(counts.sum(), support_fraction) - (
                np.cumsum(counts) - counts
            )
            bin_weights = np.clip(remaining / np.maximum(counts, 1), 0, 1)
            fits[i] = Ellipsoid.of(np.tensordot(bin_weights, moments, axes=1))
            edges[i] = (
                edges[i].take(np.flatnonzero(bin_weights)[-1], mode="clip")
                * _BAND_EDGES
            )
        active = [
            i
            for i in active
            if prev_log_dets[i] - fits[i].log_determinant >= _TOLERANCE
        ]
        if not active:
            break
    return min(fits, key=lambda fit: fit.log_determinant)


def _initial_block_moments(points: np.ndarray, support_fraction: float) -> np.ndarray:
    """Return the moments of a whole block and of two MCD support sets within it.

    The support sets come from C-steps initialised with the identity and the empirical covariance.
    """
    n_features = points.shape[1]
    support_size = _support_size(len(points), support_fraction)
    estimates = [_moments(points)]
    for fit in (
        Ellipsoid(np.zeros(n_features), np.eye(n_features), math.inf),
        Ellipsoid.of(estimates[0]),
    ):
        for _ in iterate_with_limit(_MAX_STEPS, "the robust covariance"):
            closest = np.argpartition(fit.squared_distances(points), support_size - 1)[
                :support_size
            ]
            moments = _moments(points.take(closest, axis=0))
            prev_fit, fit = fit, Ellipsoid.of(moments)
            if prev_fit.log_determinant - fit.log_determinant < _TOLERANCE:
                break
        estimates.append(moments)
    return np.stack(estimates)


def _support_size(count: float, fraction: float) -> int:
    return max(1, math.floor(fraction * count))


def _moments(points: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([points, np.ones(len(points))])
    return augmented.T @ augmented


def _moments_by_band(
    points: np.ndarray, fit: Ellipsoid, edges: np.ndarray
) -> np.ndarray:
    """Bin the points by squared Mahalanobis distance and return the moments of each bin."""
    bins = np.searchsorted(edges, fit.squared_distances(points))
    augmented = np.vstack([points.T, np.ones(len(points))])
    moments = np.empty((len(edges) + 1, len(augmented), len(augmented)))
    for row, column in zip(*np.triu_indices(len(augmented))):
        sums = np.bincount(bins, augmented[row] * augmented[column], len(moments))
        moments[:, row, column] = moments[:, column, row] = sums
    return moments
