"""Brute-force reference implementations used to verify the distributed algorithms."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between two sets of points."""
    return np.array(
        [np.sqrt(((points_b - point) ** 2).sum(axis=1)) for point in points_a]
    )


def find_nearest_neighbours(
    points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest-neighbour indices and distances; break ties by lowest index."""
    dist_matrix = distances(points, points)
    np.fill_diagonal(dist_matrix, np.inf)
    indices = np.argsort(dist_matrix.round(9), axis=1, kind="stable")[
        :, : min(count, len(points) - 1)
    ]
    return indices, np.take_along_axis(dist_matrix, indices, axis=1)


def outlier_factors(points: np.ndarray, count: int) -> np.ndarray:
    """Return the local outlier factor (LOF) of each point."""
    neighbours, knn_dists = find_nearest_neighbours(points, count)
    density = 1 / (
        np.maximum(knn_dists, knn_dists[neighbours, -1]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN cluster labels and core-point flags, visiting the points in order."""
    is_neighbour = distances(points, points) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            labels[start], stack = labels.max() + 1, [start]
            while stack:
                neighbours = np.flatnonzero(is_neighbour[stack.pop()] & (labels < 0))
                labels[neighbours] = labels[start]
                stack.extend(neighbours[is_core[neighbours]])
    return labels, is_core


def spanning_tree_heights(points: np.ndarray) -> np.ndarray:
    """Return the sorted edge lengths of a minimum spanning tree, using Prim's algorithm."""
    dist_matrix = distances(points, points)
    edge_lengths = []
    dist_to_tree = dist_matrix[0]
    is_unvisited = np.arange(len(points)) > 0
    while is_unvisited.any():
        nearest = np.where(is_unvisited, dist_to_tree, np.inf).argmin()
        edge_lengths.append(dist_to_tree[nearest])
        dist_to_tree, is_unvisited[nearest] = (
            np.minimum(dist_to_tree, dist_matrix[nearest]),
            False,
        )
    return np.sort(edge_lengths)


def components(edges: Sequence[tuple[int, int]]) -> set[frozenset[int]]:
    """Return the connected components of the graph defined by the edge list."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        smaller, larger = sorted(
            [component_by_node[source], component_by_node[target]], key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(m): m for m in component_by_node.values()}.values()
    }


def shortest_path_costs(
    goal: int, edges: Sequence[tuple[int, int, float]]
) -> dict[int, float]:
    """Return the minimum cost from each node that can reach the goal (Dijkstra's algorithm)."""
    incoming_edges = defaultdict(list)
    for source, target, weight in edges:
        incoming_edges[target].append((source, weight))
    costs, queue = {}, [(0.0, goal)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in costs:
            costs[node] = cost
            for source, weight in incoming_edges[node]:
                heapq.heappush(queue, (cost + weight, source))
    return costs


def silhouettes(dist_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from the pairwise distance matrix."""
    membership = labels[:, None] == np.unique(labels)
    dist_sums = dist_matrix @ membership
    cluster_sizes = membership.sum(axis=0)
    n_other_members = membership @ cluster_sizes - 1
    intra_dist = dist_sums[membership] / np.maximum(n_other_members, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / cluster_sizes).min(axis=1)
    return np.where(
        n_other_members > 0,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def best_inertia(points: np.ndarray, count: int) -> float:
    """Return the lowest inertia over ten k-means runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < count:
            weights = distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels, previous_labels = distances(centroids, points).argmin(axis=0), None
        while not np.array_equal(labels, previous_labels):
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
            labels, previous_labels = (
                distances(centroids, points).argmin(axis=0),
                labels,
            )
        inertias.append(within_cluster_sum_of_squares(points, labels))
    return min(inertias)


def linkage(points: np.ndarray, method: str) -> tuple[list[tuple], np.ndarray]:
    """Return the merges and cophenetic distances, computed directly from the linkage definition."""
    dist_matrix = distances(points, points)
    cophenetic = np.zeros((len(points), len(points)))

    def compute_linkage_distance(cluster_a: list[int], cluster_b: list[int]) -> float:
        if method == "ward":
            scale = np.sqrt(
                2 * len(cluster_a) * len(cluster_b) / len(cluster_a + cluster_b)
            )
            return scale * np.linalg.norm(
                points[cluster_a].mean(axis=0) - points[cluster_b].mean(axis=0)
            )
        aggregate = {"single": np.min, "complete": np.max, "average": np.mean}[method]
        return aggregate(dist_matrix[np.ix_(cluster_a, cluster_b)])

    clusters = {index: [index] for index in range(len(points))}
    merges = []
    while len(clusters) > 1:
        pairs = itertools.combinations(clusters, 2)
        height, left, right = min(
            (compute_linkage_distance(clusters[a], clusters[b]), a, b) for a, b in pairs
        )
        cophenetic[np.ix_(clusters[left], clusters[right])] = height
        clusters[len(points) + len(merges)] = merged = clusters.pop(
            left
        ) + clusters.pop(right)
        merges.append((left, right, height, len(merged)))
    return merges, cophenetic + cophenetic.T


def impute_and_standardise(
    features: pd.DataFrame, fit_rows: pd.Series | slice = slice(None)
) -> np.ndarray:
    """Impute missing values with medians and standardise, fitting both steps on ``fit_rows``."""
    imputed = features.astype(float).fillna(features[fit_rows].median())
    std = imputed[fit_rows].std(ddof=0).replace(0, 1)
    return ((imputed - imputed[fit_rows].mean()) / std).to_numpy()


def one_hot_encode(
    records: pd.DataFrame, is_training: pd.Series, drop_first: bool
) -> pd.DataFrame:
    """Return the numeric features followed by one-hot columns for the training categories."""
    indicators = {
        f"{column}_{category}": records[column] == category
        for column in CATEGORICAL_FEATURES
        for category in sorted(records[column][is_training].dropna().unique())[
            drop_first:
        ]
    }
    return records[list(NUMERIC_FEATURES)].join(pd.DataFrame(indicators)).astype(float)


def project_pca_2d(points: np.ndarray) -> np.ndarray:
    """Return each point's first two PCA scores and those components' explained variance ratios."""
    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    oriented_axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    variance_ratios = singular_values[:2] ** 2 / (singular_values**2).sum()
    return np.hstack(
        [
            centred @ np.transpose(oriented_axes),
            np.tile(variance_ratios, (len(points), 1)),
        ]
    )
