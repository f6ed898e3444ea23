"""Test metrics, distributions, salted joins and aggregations over packed blocks."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheafline.operators import matrices
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.distributions import binned_rate, histograms, kernel_densities
from sheafline.operators.joins import SALT, Lookup, salt_hot_keys
from sheafline.operators.matrices import packed_blocks
from sheafline.operators.micro_clusters import build_micro_clusters
from sheafline.operators.profiling import correlations, estimated_distinct_counts
from sheafline.operators.silhouette import silhouettes
from tests import brute_force
from tests.support import to_sorted_pandas, make_points_df


def test_salting_splits_only_hot_key_and_preserves_all_rows(spark, tiny_tasks):
    fact_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    salted_df, replicated_df = salt_hot_keys(fact_df, lookup_df, ["key"], "id")
    assert max(row[-1] for row in salted_df.groupBy("key", SALT).count().collect()) < 90
    assert replicated_df.where("key != 1").count() == 499
    lookup = Lookup.measured(lookup_df)
    assert not lookup.is_small and Lookup.measured(lookup_df.limit(9)).is_small
    joined_df = lookup.join(fact_df, ["key"], "id", "left")
    assert to_sorted_pandas(joined_df, "id").equals(
        to_sorted_pandas(fact_df.join(lookup_df, "key", "left"), "id")
    )


def test_correlations_include_all_pairs_even_when_undefined(spark):
    df = spark.range(9).selectExpr(
        "id AS x", "-2 * id AS y", "0.1D AS flat", "double(NULL) AS none"
    )
    result = {row[:2]: row[2:] for row in correlations(df, df.columns).collect()}
    assert len(result) == 16
    assert result["y", "x"] == (9, pytest.approx(-1)) and result["x", "x"] == (9, 1.0)
    assert result["x", "flat"] == (9, None) and result["none", "x"] == (0, None)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    values = 1e6 + rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4))
    not_null = rng.random(values.shape) < 0.7
    schema = "a double, b double, c double, d double"
    df = create_local_dataframe(
        spark, np.where(not_null, values, None).tolist(), schema
    )
    for *names, count, correlation in correlations(df, df.columns).collect():
        pair = list(map(df.columns.index, names))
        complete = values[not_null[:, pair].all(axis=1)][:, pair]
        assert (count, correlation) == (
            len(complete),
            pytest.approx(np.corrcoef(complete.T)[0, 1]),
        )


def test_distinct_estimates_ignore_order_duplicates_and_partitioning(spark):
    df = spark.range(0, 90_000, 1, 1).selectExpr(
        "id", "id % 2000 AS few", "id % 5000 AS more"
    )
    duplicated_df = df.union(df).repartition(7)
    expected, result = (
        estimated_distinct_counts(d, df.columns).collect() for d in (df, duplicated_df)
    )
    assert [row.distinct_estimate for row in expected] == [
        row.distinct_estimate for row in result
    ]


def test_binning_handles_boundary_values_and_constant_columns(spark):
    df = create_local_dataframe(
        spark,
        [(x, 5.0, 1) for x in (0.0, 1.0, 4.0)],
        "x double, flat double, label int",
    )
    counts = to_sorted_pandas(histograms(df, ["x", "flat"], 4), "feature", "bin_no")[
        "record_count"
    ]
    assert counts.tolist() == [0, 0, 3, 0, 1, 1, 0, 1]
    assert sorted(binned_rate(df, "x", "label", 4).collect()) == [
        (1, 0.5, 2, 1.0),
        (4, 3.5, 1, 1.0),
    ]
    assert binned_rate(df, "flat", "label", 4).collect() == [(1, 5.0, 3, 1.0)]
    assert kernel_densities(df, ["flat"], 10).isEmpty()


def test_micro_clusters_preserve_totals_across_multiple_merges(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(matrices, "_FAN_IN", 3)
    points = np.vstack([np.random.default_rng(8).normal(size=(699, 2)), [1e3, 0]])
    with packed_blocks(
        make_points_df(spark, points, np.arange(700)), "id", col("point"), 700
    ) as blocks:
        summary = build_micro_clusters(blocks, 20)
    weights = summary["weight"]
    centres = summary["centre"]
    assert (len(summary), weights.sum(), weights[centres[:, 0].argmax()]) == (
        20,
        700,
        1,
    )
    np.testing.assert_allclose(weights @ centres, points.sum(axis=0))
    assert summary["scatter"].sum() + (weights @ centres**2).sum() == pytest.approx(
        (points**2).sum()
    )


def test_silhouettes_of_tight_overlapping_and_singleton_clusters(spark):
    rng = np.random.default_rng(9)
    sizes = [2_000, 300, 300, 1]
    labels = np.repeat(np.arange(4), sizes)
    points = (
        rng.lognormal(size=(len(labels), 3))
        * np.array([30, 0.01, 0.02, 1])[labels, None]
    )
    df = make_points_df(
        spark, np.column_stack([points, labels]), np.arange(len(labels))
    )
    with packed_blocks(df, "id", col("point"), len(labels)) as blocks:
        (result,) = silhouettes(
            blocks, lambda block: (block[:, :-1], block[:, -1:].astype(int))
        )
    expected = brute_force.silhouettes(brute_force.distances(points, points), labels)
    assert result.sizes.tolist() == sizes
    for label in range(4):
        assert result.mean(label) == pytest.approx(
            expected[labels == label].mean(), abs=0.01
        )
