"""Histograms for large nodes are aggregated per task rather than per training block."""

import numpy as np
import pytest

from sheafline.models.trees import growth
from sheafline.models.trees.examples import TreeSettings
from sheafline.models.trees.nodes import FIRST_ROOT
from sheafline.models.trees.splits import SplitCandidates, leaves


def test_each_task_aggregates_its_blocks_into_one_histogram(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    df = spark.range(1_200).selectExpr("id", "sin(id) AS x", "'a' AS kind", "2D AS y")
    candidates = SplitCandidates.fit(df, ["x"], ["kind"], "y")
    root = leaves(np.array([FIRST_ROOT]), 1_200, 2_400)
    with growth.training_blocks(df, "id", candidates) as blocks:
        histograms_df = growth._build_node_histograms(
            blocks, candidates, TreeSettings(1, 3, 2), root, root["key"]
        )
        histograms = [
            np.frombuffer(row.sums).reshape(2, -1) for row in histograms_df.collect()
        ]
    assert (blocks.count, len(histograms)) == (20, 2)
    assert sum(histograms)[:, -1] == pytest.approx([1_200, 2_400])
