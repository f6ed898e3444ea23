"""Isolation forest scores from the leaf lookup table match those from traversing every tree."""

import numpy as np
import pytest

from sheafline.models import isolation
from tests.support import make_points_df


@pytest.mark.parametrize("count", [1, 500])
def test_leaf_lookup_matches_tree_traversal(spark, count):
    points = np.random.default_rng(9).standard_cauchy((500, 3))
    train_df = make_points_df(spark, points[:count], np.arange(count))
    forest = isolation.fit_isolation_forest(train_df, count, trees=20)
    boundary_points = np.repeat(forest.cuts[:, 1:2], 3, axis=1)
    points = np.vstack([points, boundary_points, [np.inf, -np.inf, np.nan]])
    rows = np.arange(len(points))[:, None]
    trees = np.arange(20)
    nodes = 1
    for _ in range(8):
        nodes = 2 * nodes + (
            points[rows, forest.axes[trees, nodes]] > forest.cuts[trees, nodes]
        )
    avg_path_length = isolation._average_path_length(forest.points_per_tree) or 1.0
    expected_scores = 2 ** (-forest.cuts[trees, nodes].mean(axis=1) / avg_path_length)
    np.testing.assert_array_equal(forest._scores(points), expected_scores)
    leaf_table = forest._leaves[0]
    leaf_level = forest.cuts[:, 256:]
    path_lengths = leaf_level[np.isfinite(leaf_level)]
    np.testing.assert_array_equal(
        leaf_table[np.isin(leaf_table, path_lengths)], path_lengths
    )
