"""Test that spanning trees are exact for any cell partitioning, without a full search per step."""

import itertools

import numpy as np
import pytest

from sheafline.operators import bounded
from sheafline.operators.neighbours.cell_search import CellSearch
from sheafline.operators.neighbours.cell_spanning import span
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.linking import minimum_spanning_tree
from sheafline.operators.neighbours.metric import Metric
from tests.support import make_points_df


def kruskal(points: np.ndarray) -> set[tuple[int, int]]:
    sq_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    labels, edges = np.arange(len(points)), set()
    for left, right in sorted(
        itertools.combinations(range(len(points)), 2), key=sq_distances.item
    ):
        if labels[left] != labels[right]:
            labels[labels == labels[left]] = labels[right]
            edges.add((left, right))
    return edges


def make_layered_points(seed: int, count: int) -> np.ndarray:
    """Generate distinct grid points in three well-separated layers, with many distance ties."""
    rng = np.random.default_rng(seed)
    points = rng.integers([3, 16, 16], size=(count, 3)) * [40.0, 1, 1]
    return rng.permutation(np.unique(points, axis=0))


@pytest.mark.parametrize("count", [1, 2, 9, 600])
def test_cell_spanning_tree_breaks_ties_by_id(count):
    points = make_layered_points(count, count)
    assert sorted(zip(*span(points, Metric(3))[:2])) == sorted(kruskal(points))


def test_cell_spanning_tree_averages_under_two_queries_per_point(monkeypatch):
    points = np.random.default_rng(7).normal(size=(20_000, 3))
    query_counts = []
    original_nearest = CellSearch.nearest

    def spy_nearest(search, queries, count):
        query_counts.append(len(queries.points))
        return original_nearest(search, queries, count)

    monkeypatch.setattr(CellSearch, "nearest", spy_nearest)
    assert len(span(points, Metric(3)).query) == len(points) - 1
    assert sum(query_counts) < 2 * len(points)


def test_cells_are_connected_without_relabelling_the_index(spark, monkeypatch):
    monkeypatch.delattr(NeighbourIndex, "relabelled")
    monkeypatch.setattr(bounded, "TASK_ROWS", 70)
    points = make_layered_points(8, 360)
    edges = minimum_spanning_tree(
        make_points_df(spark, points, np.arange(len(points))), Metric(3)
    )
    assert sorted(row[:2] for row in edges.collect()) == sorted(kruskal(points))
