"""k-means for multiple cluster counts and initialisations, with shared passes over the data.

Ten initialisations for six values of k would take sixty MLlib fits of dozens of passes each.
Instead, initialisations are compared on micro-clusters of all points, and only the best for each k
is refined on the full dataset, with all values of k sharing the same passes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from sheafline.models.convergence import iterate_with_limit
from sheafline.operators.matrices import (
    Blocks,
    apply_to_points,
    quick_squared_distances,
    slices,
    squared_distances,
)
from sheafline.operators.micro_clusters import build_micro_clusters
from sheafline.operators.sampling import SEED
from sheafline.operators.scaling import Scaler
from sheafline.operators.silhouette import silhouettes

_NUM_INITS = 10
_SEED_TRIALS = 4
_MAX_STEPS = 300

# Refinement stops when updating the centres would reduce inertia by less than this fraction.
_TOLERANCE = 1e-5


class Clustering(NamedTuple):
    """Cluster centres, the count and mean of each one's assigned points, and the total inertia."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def of(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build from per-cluster weight, squared distance and coordinate sums; drop empty ones."""
        centres = centres[totals[:, 0] > 0]
        totals = totals[totals[:, 0] > 0]
        return cls(
            centres,
            totals[:, 0],
            totals[:, 2:] / totals[:, :1],
            float(totals[:, 1].sum()),
        )

    @property
    def is_settled(self) -> bool:
        """Whether the fit has converged: updating the centres would barely reduce inertia."""
        improvement = self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
        is_unchanged = np.allclose(self.means, self.centres, rtol=1e-12, atol=1e-12)
        return is_unchanged or improvement <= _TOLERANCE * self.inertia


@dataclass(frozen=True)
class CentreModel:
    """Assigns each row to its nearest cluster centre in scaled feature space."""

    scaler: Scaler
    centres: np.ndarray

    def cluster(self) -> Column:
        """Return the index of each row's nearest centre, given its unscaled columns."""
        centres = self.centres
        nearest = apply_to_points(
            lambda p: find_nearest_centres(p, centres), self.scaler.point(), "bigint"
        )
        return nearest.cast("int")


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    nearest = [
        squared_distances(chunk, centres).argmin(axis=1) for chunk in slices(points)
    ]
    return np.concatenate(nearest)


def fit_kmeans(
    blocks: Blocks, cluster_counts: Sequence[int], micro_clusters: int = 1_024
) -> dict[int, Clustering]:
    """Fit k-means for each cluster count; too few distinct points result in fewer centres.

    Initialisations are compared on ``micro_clusters`` micro-clusters, which are also used to
    reseed empty clusters.
    """
    summary = build_micro_clusters(blocks, micro_clusters)
    points = summary["centre"].copy()
    weights = summary["weight"].copy()
    random = np.random.default_rng(SEED)
    seed = partial(_seed, points, weights, random=random)
    centres_by_k, best_centres = {}, points[:1]
    for k in sorted(cluster_counts):
        # One initialisation extends the previous best fit, so inertia cannot increase with k.
        first_idx = random.choice(len(points), _NUM_INITS, p=weights / weights.sum())
        inits = [
            seed(initial, k) for initial in (best_centres, *points[first_idx, None])
        ]
        fits = [
            _fit_until_converged(points, weights, centres, seed) for centres in inits
        ]
        centres_by_k[k] = best_centres = min(fits, key=lambda fit: fit.inertia).centres
    return _refine_clusterings(blocks, centres_by_k, seed)


def compute_mean_silhouettes(
    blocks: Blocks, fits: dict[int, Clustering]
) -> dict[int, float | None]:
    """Compute the mean Euclidean silhouette score of each clustering."""

    def assign_labels(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points, np.column_stack(
            [find_nearest_centres(points, f.centres) for f in fits.values()]
        )

    return {
        k: scores.mean() for k, scores in zip(fits, silhouettes(blocks, assign_labels))
    }


def _refine_clusterings(
    blocks: Blocks, unconverged: dict[int, np.ndarray], seed: Callable
) -> dict[int, Clustering]:
    """Run Lloyd iterations over all points, sharing each pass across unconverged clusterings."""
    fits = {}
    for _ in iterate_with_limit(_MAX_STEPS, "k-means"):
        for (k, centres), totals in zip(
            [*unconverged.items()], _aggregate_cluster_totals(blocks, unconverged)
        ):
            fit = fits[k] = Clustering.of(centres, totals)
            if fit.is_settled and len(fit.centres) == len(centres):
                del unconverged[k]
            else:
                unconverged[k] = seed(fit.means, len(centres))
        if not unconverged:
            break
    return fits


def _aggregate_cluster_totals(
    blocks: Blocks, centres_by_k: dict[int, np.ndarray]
) -> list[np.ndarray]:
    def compute_partial_sums(points: np.ndarray) -> np.ndarray:
        weights = np.ones(len(points))
        return np.vstack(
            [
                _compute_cluster_totals(points, weights, centres)
                for centres in centres_by_k.values()
            ]
        )

    end_offsets = np.cumsum([len(centres) for centres in centres_by_k.values()])
    return np.split(blocks.total(compute_partial_sums), end_offsets[:-1])


def _compute_cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and coordinates."""
    nearest = quick_squared_distances(points, centres).argmin(axis=1)
    membership = (nearest == np.arange(len(centres))[:, None]) * weights
    sq_distances = ((points - centres[nearest]) ** 2).sum(axis=1)
    return membership @ np.column_stack([np.ones(len(points)), sq_distances, points])


def _fit_until_converged(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, seed: Callable
) -> Clustering:
    for _ in iterate_with_limit(_MAX_STEPS, "a start of k-means"):
        fit = Clustering.of(centres, _compute_cluster_totals(points, weights, centres))
        if fit.is_settled and len(fit.centres) == len(centres):
            break
        centres = seed(fit.means, len(centres))
    return fit


def _seed(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    count: int,
    random: np.random.Generator,
) -> np.ndarray:
    """Extend the centres to ``count`` using greedy k-means++ (Arthur and Vassilvitskii 2007)."""
    if len(centres) >= count:
        return centres
    sq_distances = squared_distances(points, centres).min(axis=1)
    while len(centres) < count and (potential := weights @ sq_distances) > 0:
        candidates = points[
            random.choice(
                len(points), _SEED_TRIALS, p=weights * sq_distances / potential
            )
        ]
        new_sq_distances = np.minimum(
            sq_distances[:, None], squared_distances(points, candidates)
        )
        best = (weights @ new_sq_distances).argmin()
        centres = np.vstack([centres, candidates[best]])
        sq_distances = new_sq_distances[:, best]
    return centres
