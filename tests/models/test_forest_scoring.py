"""A forest that is too large to broadcast scores rows without replicating them per tree."""

import numpy as np

from sheafline.models.trees.examples import TreeSettings
from sheafline.models.trees.growth import grow_forest
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators import bounded
from tests.support import to_sorted_pandas, shuffled_bytes


def test_rows_are_shuffled_once_for_all_trees(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id", "sin(id) AS x", "string(id % 3) AS kind")
    train_df = df.where("id < 300").selectExpr("*", "x + id % 3 AS y")
    candidates = SplitCandidates.fit(train_df, ["x"], ["kind"], "y")
    forest = grow_forest(train_df, "id", candidates, TreeSettings(50, 4, 2))
    expected = to_sorted_pandas(forest.transform(df, "guess"), "id")
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    with shuffled_bytes() as shuffle_sizes:
        scored_df = forest.transform(df, "guess")
    assert to_sorted_pandas(scored_df, "id").equals(expected)
    assert 0 < sum(shuffle_sizes) < 100 * len(expected)

    projected = to_sorted_pandas(
        forest.transform(df, "guess", drop=["x", "kind"]), "id"
    )
    assert list(projected) == ["id", "guess"]
    np.testing.assert_array_equal(projected["guess"], expected["guess"])


def test_shuffles_only_subtree_fields_needed_for_traversal(spark, monkeypatch):
    train_df = spark.range(3_000).selectExpr(
        "id", "rand(1) AS x", "rand(99) AS z", "'a' AS kind"
    )
    train_df = train_df.selectExpr("*", "x + z AS y")
    candidates = SplitCandidates.fit(train_df, ["x", "z"], ["kind"], "y")
    forest = grow_forest(train_df, "id", candidates, TreeSettings(4, 22, 2))
    df = train_df.limit(500)
    expected = to_sorted_pandas(forest.transform(df, "guess"), "id")
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    with shuffled_bytes() as shuffle_sizes:
        scored_df = forest.transform(df, "guess")
    assert to_sorted_pandas(scored_df, "id").equals(expected)
    assert (
        sum(shuffle_sizes)
        < 0.8 * forest.subtrees.selectExpr("sum(length(packed))").first()[0]
    )
