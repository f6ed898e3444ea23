"""Test that outlier factors are exact for any cell partitioning, without a row per k-NN edge."""

import numpy as np
import pytest

from sheafline.operators import bounded
from sheafline.operators.joins import Lookup
from sheafline.operators.matrices import unpack
from sheafline.operators.neighbours import outliers, pieces
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.nearest import k_nearest_neighbours, outlier_factors
from tests import brute_force
from tests.support import to_sorted_pandas, make_points_df


def compute_outlier_factors(spark, points: np.ndarray, count: int) -> np.ndarray:
    points_df = make_points_df(spark, points, np.arange(len(points)))
    result = outlier_factors(points_df, Metric(points.shape[1]), count)
    return to_sorted_pandas(result, "id")["outlier_factor"].to_numpy()


def test_results_are_identical_when_cells_have_fewer_than_k_points(spark, monkeypatch):
    monkeypatch.delattr(Lookup, "join")
    points = np.random.default_rng(3).standard_cauchy((90, 3))
    baseline = compute_outlier_factors(spark, points, 25)
    np.testing.assert_allclose(baseline, brute_force.outlier_factors(points, 25))
    monkeypatch.setattr(bounded, "TASK_ROWS", 30)
    np.testing.assert_array_equal(compute_outlier_factors(spark, points, 25), baseline)


def test_cells_spanning_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(bounded, "TASK_ROWS", 30_000)
    points = np.random.default_rng(4).normal(size=(44_000, 2))
    points_df = make_points_df(spark, points, np.arange(len(points)))
    edges = to_sorted_pandas(
        k_nearest_neighbours(points_df, Metric(2), 3), "id", "place"
    )
    neighbours, distances = (
        edges[c].to_numpy().reshape(-1, 3) for c in ("neighbour_id", "distance")
    )
    density = 1 / (
        np.maximum(distances, distances[neighbours, -1]).mean(axis=1) + 1e-10
    )
    np.testing.assert_allclose(
        compute_outlier_factors(spark, points, 3),
        density[neighbours].mean(axis=1) / density,
    )


@pytest.mark.parametrize("count", [1, 3])
def test_equidistant_points_have_outlier_factor_of_one(spark, count):
    np.testing.assert_allclose(
        compute_outlier_factors(spark, np.eye(3)[:count], 25), np.ones(count)
    )


def test_excess_duplicates_are_pruned_without_checkpointing(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    monkeypatch.setattr(bounded, "TASK_ROWS", 150)
    rng = np.random.default_rng(10)
    distinct_points = rng.normal(size=(60, 2))
    points = rng.permutation(
        np.repeat(distinct_points, [120, 9, 5, 4, 3, *[1] * 55], axis=0)
    )
    np.testing.assert_allclose(
        compute_outlier_factors(spark, points, 3),
        brute_force.outlier_factors(points, 3),
    )


def test_multi_cell_query_is_stored_once(spark, monkeypatch):
    tables = []
    original_scratch_table = outliers.scratch_table

    def spy_scratch_table(df, **options):
        tables.append(original_scratch_table(df, **options))
        return tables[-1]

    monkeypatch.setattr(outliers, "scratch_table", spy_scratch_table)
    monkeypatch.setattr(bounded, "TASK_ROWS", 30)
    points = np.random.default_rng(11).normal(size=(120, 7))
    np.testing.assert_allclose(
        compute_outlier_factors(spark, points, 9),
        brute_force.outlier_factors(points, 9),
    )
    queries = unpack([pieces.filter_by_kind(tables[0], pieces.QUESTIONS).toArrow()])
    assert 0 < sum(map(len, queries)) <= len(points)
