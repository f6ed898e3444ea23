"""Trees share shuffled training rows when the training set exceeds the per-task row limit."""

import numpy as np

from sheafline.models.trees.examples import TreeSettings
from sheafline.models.trees.growth import grow_forest
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators import bounded
from tests.support import to_sorted_pandas, shuffled_bytes


def test_training_rows_are_not_shuffled_once_per_tree(spark, monkeypatch):
    num_rows = 8_000
    settings = TreeSettings(trees=60, max_depth=4, min_split_rows=2)
    df = spark.range(num_rows).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(7 * id) / 99 AS y"
    )
    df = df.selectExpr("*", "'a' AS kind")
    candidates = SplitCandidates.fit(df, ["x"], ["kind"], "y")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    baseline_forest = grow_forest(df, "id", candidates, settings)
    monkeypatch.setattr(bounded, "TASK_ROWS", 3_000)
    with shuffled_bytes() as shuffle_sizes:
        partitioned_forest = grow_forest(df, "id", candidates, settings)
    assert 0 < sum(shuffle_sizes) < 3 * num_rows * settings.trees
    predictions = (
        to_sorted_pandas(f.transform(df, "guess"), "id")["guess"]
        for f in (partitioned_forest, baseline_forest)
    )
    np.testing.assert_allclose(*predictions)
