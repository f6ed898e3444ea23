"""Hierarchical clustering of a bounded set of aggregates, such as group profiles or micro-clusters.

Spark computes the aggregates; merging them is a small sequential step. For exact single-linkage
clustering of individual records, see ``operators.neighbours.linking``.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sheafline.operators.matrices import squared_distances

LINKAGES = ("ward", "complete", "average", "single")

# The distance matrix for this many leaves uses 128 MiB.
MAX_LEAVES = 4_096


class Merge(NamedTuple):
    """A merge of two clusters. Leaf ids start at 0, and each merged cluster gets the next id."""

    left_id: int
    right_id: int
    height: float
    size: int


@dataclass(frozen=True)
class Dendrogram:
    """A cluster hierarchy in which leaf ``i`` represents ``sizes[i]`` points at ``centres[i]``."""

    centres: np.ndarray
    sizes: np.ndarray
    merges: list[Merge]

    @classmethod
    def build(
        cls, centres: np.ndarray, sizes: np.ndarray, linkage: str
    ) -> "Dendrogram":
        """Repeatedly merge the two closest clusters, breaking ties by the lowest pair of ids."""
        n_leaves = len(centres)
        weights = sizes.astype(np.float64)
        distances = np.sqrt(squared_distances(centres, centres))
        if linkage == "ward":
            distances *= np.sqrt(
                2 * np.outer(weights, weights) / np.add.outer(weights, weights)
            )
        np.fill_diagonal(distances, np.inf)
        ids = np.arange(n_leaves)
        min_distances = distances.min(axis=1, initial=np.inf)
        merges = []
        for merged_id in range(n_leaves, 2 * n_leaves - 1):
            left = np.lexsort((ids, min_distances))[0]
            right = np.lexsort((ids, distances[left]))[0]
            height = max(
                float(min_distances[left]), merges[-1].height if merges else 0.0
            )
            size = weights[left] + weights[right]
            merges.append(Merge(int(ids[left]), int(ids[right]), height, int(size)))

            is_stale = (min_distances < np.inf) & (
                min_distances == np.minimum(distances[left], distances[right])
            )
            merged_distances = _distances_to_union(
                distances, weights, left, right, linkage
            )
            distances[left] = distances[:, left] = merged_distances
            distances[right] = distances[:, right] = distances[left, left] = np.inf
            ids[left], weights[left] = merged_id, size
            min_distances[is_stale] = distances[is_stale].min(axis=1)
            min_distances = np.minimum(min_distances, distances[left])
        return cls(centres, sizes, merges)

    def cut(self, n_clusters: int) -> np.ndarray:
        """Cut into ``n_clusters`` and return leaf labels, numbered from 0 in first-leaf order."""
        n_leaves = len(self.centres)
        first_leaves = list(range(n_leaves))
        labels = np.arange(n_leaves)
        for merge in self.merges[: max(0, n_leaves - n_clusters)]:
            new_label, old_label = sorted(
                [first_leaves[merge.left_id], first_leaves[merge.right_id]]
            )
            labels[labels == old_label] = new_label
            first_leaves.append(new_label)
        return np.unique(labels, return_inverse=True)[1]

    def cophenetic_correlation(self) -> float | None:
        """Correlate merge heights with leaf distances; return None if either is constant.

        This is the Pearson correlation over leaf pairs, weighted by their number of point pairs.
        """
        n_leaves = len(self.centres)
        heights = np.zeros((n_leaves, n_leaves))
        members = [[leaf] for leaf in range(n_leaves)]
        for merge in self.merges:
            heights[np.ix_(members[merge.left_id], members[merge.right_id])] = (
                merge.height
            )
            members.append(members[merge.left_id] + members[merge.right_id])
        pairs = np.triu_indices(n_leaves, 1)
        distances = np.sqrt(squared_distances(self.centres, self.centres))
        observations = distances[pairs], (heights + heights.T)[pairs]
        if n_leaves < 3 or not np.ptp(observations, axis=1).all():
            return None
        weights = self.sizes / self.sizes.sum()
        covariance = np.cov(
            observations, aweights=np.outer(weights, weights)[pairs], bias=True
        )
        return float(covariance[0, 1] / np.sqrt(covariance[0, 0] * covariance[1, 1]))


def _distances_to_union(
    distances: np.ndarray, weights: np.ndarray, left: int, right: int, linkage: str
) -> np.ndarray:
    """Compute distances to the merged cluster using the Lance-Williams (1967) update."""
    to_left = distances[left]
    to_right = distances[right]
    a = weights[left]
    b = weights[right]
    if linkage == "single":
        return np.minimum(to_left, to_right)
    if linkage == "complete":
        return np.maximum(to_left, to_right)
    if linkage == "average":
        return (a * to_left + b * to_right) / (a + b)
    if linkage == "ward":
        weighted_squares = (a + weights) * to_left**2 + (b + weights) * to_right**2
        return np.sqrt(
            (weighted_squares - weights * to_left[right] ** 2) / (a + b + weights)
        )
    raise ValueError(f"unknown linkage {linkage!r}; choose one of {LINKAGES}")
