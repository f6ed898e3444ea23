"""Dendrograms match a brute-force implementation of each linkage method."""

import numpy as np
import pytest

from sheafline.models.hierarchy import LINKAGES, Dendrogram
from tests import brute_force


@pytest.mark.parametrize("linkage", LINKAGES)
def test_merges_and_cophenetic_correlation(linkage):
    points = np.random.default_rng(12).lognormal(size=(24, 3))
    points[[5, 17]], points[20] = points[9], points[2]
    tree = Dendrogram.build(points, np.ones(len(points)), linkage)
    merges, heights = brute_force.linkage(points, linkage)
    np.testing.assert_allclose(tree.merges, merges, atol=1e-12)
    pairs = np.triu_indices(len(points), 1)
    expected = np.corrcoef(
        brute_force.distances(points, points)[pairs], heights[pairs]
    )[0, 1]
    assert tree.cophenetic_correlation() == pytest.approx(expected)


@pytest.mark.parametrize("linkage", ["single", "complete"])
def test_breaks_ties_by_lowest_cluster_id_pair(linkage):
    lattice = (
        np.random.default_rng(13)
        .permutation(np.argwhere(np.ones((4, 4))))
        .astype(float)
    )
    tree = Dendrogram.build(lattice, np.ones(16), linkage)
    np.testing.assert_allclose(tree.merges, brute_force.linkage(lattice, linkage)[0])


def test_weighted_leaves_are_equivalent_to_duplicated_points():
    points = np.random.default_rng(14).normal(size=(8, 2))
    weights = np.arange(1, 9)
    expected, _ = brute_force.linkage(np.repeat(points, weights, axis=0), "ward")
    merges = Dendrogram.build(points, weights, "ward").merges
    np.testing.assert_allclose(np.array(merges)[:, 2:], np.array(expected)[-7:, 2:])


@pytest.mark.parametrize("count", [0, 1, 2])
def test_correlation_is_none_with_fewer_than_three_leaves(count):
    tree = Dendrogram.build(np.eye(2)[:count], np.ones(count), "ward")
    assert (len(tree.merges), tree.cophenetic_correlation()) == (
        max(0, count - 1),
        None,
    )
