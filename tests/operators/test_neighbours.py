"""Test the neighbour operators against brute-force pairwise comparison on edge-case points."""

import numpy as np
import pytest

from sheafline.operators.neighbours import cell_search, index
from sheafline.operators.neighbours.cells import Queries
from sheafline.operators.neighbours.density import dbscan
from sheafline.operators.neighbours.linking import minimum_spanning_tree
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.nearest import (
    index_deduplicated_points,
    kth_distances,
    k_nearest_neighbours,
    outlier_factors,
)
from tests import brute_force
from tests.support import to_sorted_pandas, make_points_df

METRIC = Metric(3)


def make_edge_case_points() -> np.ndarray:
    """Generate two blobs, a grid with distance ties, extreme outliers and one-third duplicates."""
    rng = np.random.default_rng(1)
    parts = [
        rng.normal(0, 1, (110, 3)),
        rng.normal(9, 0.3, (70, 3)),
        rng.integers(0, 4, (90, 3)) + [20, 0, 0],
        rng.standard_cauchy((30, 3)) * 50,
        np.full((150, 3), 0.25),
    ]
    return rng.permutation(np.vstack(parts))


POINTS = make_edge_case_points()
IDS = 2**60 + 3 * np.arange(len(POINTS))


@pytest.fixture
def points(spark, tiny_tasks):
    return make_points_df(spark, POINTS, IDS)


def test_knn_is_exact_and_breaks_ties_by_lowest_id(points):
    result = to_sorted_pandas(k_nearest_neighbours(points, METRIC, 4), "id", "place")
    neighbours, distances = brute_force.find_nearest_neighbours(POINTS, 4)
    assert result["neighbour_id"].tolist() == IDS[neighbours].ravel().tolist()
    np.testing.assert_allclose(result["distance"], distances.ravel(), rtol=1e-9)


def test_kth_distance_counts_self_and_duplicates(points):
    result = to_sorted_pandas(kth_distances(points, METRIC, 6), "id")
    np.testing.assert_allclose(
        result["distance"], brute_force.find_nearest_neighbours(POINTS, 5)[1][:, -1]
    )


def test_outlier_factors(points):
    result = to_sorted_pandas(outlier_factors(points, METRIC, 7), "id")
    np.testing.assert_allclose(
        result["outlier_factor"], brute_force.outlier_factors(POINTS, 7)
    )


@pytest.mark.parametrize(("radius", "min_points"), [(1.0, 8), (0.35, 3), (0.1, 500)])
def test_dbscan_labels_match_sequential_run_in_id_order(points, radius, min_points):
    result = to_sorted_pandas(dbscan(points, METRIC.axes, radius, min_points), "id")
    labels, is_core = brute_force.dbscan(POINTS, radius, min_points)
    assert result["is_core"].tolist() == is_core.tolist()
    assert result["cluster_id"].tolist() == labels.tolist()


def test_spanning_tree_is_minimal_and_connects_all_points(points):
    edges = to_sorted_pandas(minimum_spanning_tree(points, METRIC), "distance")
    left, right = (
        np.searchsorted(IDS, edges[id_col]) for id_col in ("left_id", "right_id")
    )
    assert (left < right).all()
    assert brute_force.components(list(zip(left, right))) == {
        frozenset(range(len(POINTS)))
    }
    np.testing.assert_allclose(
        edges["distance"], np.linalg.norm(POINTS[left] - POINTS[right], axis=1)
    )
    np.testing.assert_allclose(
        edges["distance"], brute_force.spanning_tree_heights(POINTS)
    )


def test_category_code_distances_match_weighted_one_hot_encoding(spark, tiny_tasks):
    rng = np.random.default_rng(2)
    costs = np.array([0.0, 0.2, 0.5, 3.0, 40.0])
    numeric = rng.normal(size=(200, 2))
    codes = rng.integers(0, len(costs), (200, 2))
    indicators = np.diag(np.sqrt(costs))[codes].reshape(200, -1)
    points_df = make_points_df(spark, np.hstack([numeric, codes]), np.arange(200))
    result = to_sorted_pandas(
        k_nearest_neighbours(points_df, Metric(2, (costs, costs)), 9), "id", "place"
    )
    neighbours, distances = brute_force.find_nearest_neighbours(
        np.hstack([numeric, indicators]), 9
    )
    assert result["neighbour_id"].tolist() == neighbours.ravel().tolist()
    np.testing.assert_allclose(result["distance"], distances.ravel())


@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_cell_search_is_exact_with_small_batches(monkeypatch, offset):
    for name, size in (
        ("_PATCH_POINTS", 9),
        ("_QUERIES_AT_ONCE", 50),
        ("_MAX_PENDING_MATCHES", 99),
    ):
        monkeypatch.setattr(cell_search, name, size)
    points = np.round(POINTS * 64) / 64 + offset
    search = cell_search.CellSearch(
        points, np.zeros(len(points), int), METRIC, len(points)
    )
    result = search.nearest(Queries(points, np.full(len(points), np.inf)), 6)
    expected = np.argsort(brute_force.distances(points, points), axis=1, kind="stable")[
        :, :6
    ]
    assert result.point.tolist() == expected.ravel().tolist()


def test_cell_sizes_are_bounded_with_multi_step_partitioning(points, monkeypatch):
    monkeypatch.setattr(index, "_CUTS_PER_STEP", 2)
    sizes = index_deduplicated_points(points, METRIC, 5).contents.size
    assert 0 < sizes.min() and sizes.max() <= 60


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_points_than_neighbours(spark, count):
    points_df = make_points_df(spark, np.eye(3)[:count], np.arange(count))
    assert k_nearest_neighbours(points_df, METRIC, 5).count() == count * (count - 1)
    assert kth_distances(points_df, METRIC, 10).count() == 0
    assert minimum_spanning_tree(points_df, METRIC).count() == count - 1
