"""Approximate Euclidean silhouette scores in two passes, without computing all pairwise distances.

Every point is scored against each label's micro-clusters rather than against every other point.
Its mean distance to a micro-cluster is approximated by the root mean squared distance, which is
known exactly. This slightly overestimates distances to only the few nearest micro-clusters, so mean
scores are accurate to a few thousandths. MLlib's evaluator only offers the squared Euclidean form.
"""

from typing import NamedTuple

import numpy as np

from sheafline.operators.matrices import Blocks, quick_squared_distances
from sheafline.operators.micro_clusters import Labeller, build_micro_clusters

_MICRO_CLUSTERS = 1_024


class Silhouettes(NamedTuple):
    """The point count and silhouette score sum for each label of one clustering."""

    sizes: np.ndarray
    sums: np.ndarray

    def mean(self, label: int | None = None) -> float | None:
        """Return the mean score of one label or all points; None if under two labels are in use."""
        if np.count_nonzero(self.sizes) < 2:
            return None
        selector = slice(None) if label is None else label
        return float(np.sum(self.sums[selector]) / np.sum(self.sizes[selector]))


def silhouettes(blocks: Blocks, labeller: Labeller) -> list[Silhouettes]:
    """Compute silhouette scores for each clustering from ``labeller``; labels are zero-based."""
    micro_clusters = build_micro_clusters(blocks, _MICRO_CLUSTERS, labeller)
    centres = micro_clusters["centre"].copy()
    variances = micro_clusters["scatter"] / micro_clusters["weight"]
    label_count = micro_clusters["labels"].max() + 1
    # member_counts[c, g, l] is the number of points in micro-cluster c with label l in clustering g.
    has_label = micro_clusters["labels"][:, :, None] == np.arange(label_count)
    member_counts = has_label * micro_clusters["weight"][:, None, None]
    sizes = member_counts.sum(axis=0)

    def sum_silhouette_scores(block: np.ndarray) -> np.ndarray:
        points, labels = labeller(block)
        squared_dists = quick_squared_distances(points, centres)
        squared_dists += variances
        dist_sums = np.tensordot(
            np.sqrt(squared_dists, out=squared_dists), member_counts, axes=1
        )
        is_assigned = labels[:, :, None] == np.arange(label_count)
        other_member_counts = (sizes * is_assigned).sum(axis=2) - 1
        intra_dist = (dist_sums * is_assigned).sum(axis=2) / np.maximum(
            other_member_counts, 1
        )
        inter_dist = np.where(
            is_assigned | (sizes == 0), np.inf, dist_sums / np.maximum(sizes, 1)
        ).min(axis=2)
        max_dist = np.maximum(intra_dist, inter_dist)
        is_defined = (other_member_counts > 0) & (max_dist > 0) & (max_dist < np.inf)
        scores = np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros_like(max_dist),
            where=is_defined,
        )
        return (scores[:, :, None] * is_assigned).sum(axis=0)

    return list(
        map(Silhouettes, sizes.astype(np.int64), blocks.total(sum_silhouette_scores))
    )
