"""Tree training matches an exhaustive split search, regardless of how work is partitioned."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from sheafline.models.trees import growth
from sheafline.models.trees.examples import TreeSettings
from sheafline.models.trees.forest import Forest
from sheafline.models.trees.growth import grow_forest
from sheafline.models.trees.nodes import depths, merged
from sheafline.models.trees.splits import LEAF, SplitCandidates
from sheafline.operators import bounded
from sheafline.operators.matrices import unpack
from sheafline.plans.training.trees import YIELD_FOREST_SETTINGS, YIELD_TREE_SETTINGS
from sheafline.sources.saved_models import load_model, load_or_fit, save_model
from tests.support import to_sorted_pandas

TREE_SETTINGS = TreeSettings(trees=1, max_depth=6, min_split_rows=10)


def make_synthetic_table() -> pd.DataFrame:
    rng, size = np.random.default_rng(10), 400
    x = rng.lognormal(size=size)
    kind = rng.choice(list("abcde"), size, p=[0.6, 0.2, 0.1, 0.09, 0.01])
    y = np.sin(x) + 3 * (kind == "c") + rng.normal(0, 0.1, size)
    return pd.DataFrame(
        {"id": np.arange(size), "x": x, "flat": 1.0, "kind": kind, "y": y}
    )


TABLE = make_synthetic_table()


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(TABLE)


@pytest.fixture(scope="module")
def candidates(rows):
    return SplitCandidates.fit(rows, ["x", "flat"], ["kind"], "y")


def collect_predictions(rows, forest) -> np.ndarray:
    return to_sorted_pandas(forest.transform(rows, "guess"), "id")["guess"].to_numpy()


def recursive_fit(
    node_mask: np.ndarray, splits: list[np.ndarray], depth: int
) -> np.ndarray:
    y = TABLE["y"].to_numpy()
    child_masks = [(node_mask & left, node_mask & ~left) for left in splits]
    child_masks = [pair for pair in child_masks if all(mask.any() for mask in pair)]
    if depth == 0 or node_mask.sum() < TREE_SETTINGS.min_split_rows or not child_masks:
        return node_mask * y[node_mask].mean()
    best_split = min(
        child_masks, key=lambda pair: sum(y[mask].var() * mask.sum() for mask in pair)
    )
    return sum(recursive_fit(mask, splits, depth - 1) for mask in best_split)


@pytest.mark.parametrize("task_rows", [60, 1_000])
def test_tree_selects_best_split_at_every_node(
    rows, candidates, monkeypatch, task_rows
):
    monkeypatch.setattr(bounded, "TASK_ROWS", task_rows)
    splits = [
        TABLE["x"].to_numpy() <= threshold for threshold in candidates.bin_tops[0]
    ]
    splits += [TABLE["kind"].to_numpy() == level for level in "abcde"]
    tree = grow_forest(rows, "id", candidates, TREE_SETTINGS)
    root_mask = np.ones(len(TABLE), bool)
    for depth in (2, 6):
        np.testing.assert_allclose(
            collect_predictions(rows, tree.pruned(depth)),
            recursive_fit(root_mask, splits, depth),
        )


def test_distributed_histogram_training_matches_task_local_training(
    rows, candidates, monkeypatch
):
    settings = replace(TREE_SETTINGS, trees=5, min_split_rows=40)
    baseline_forest = grow_forest(rows, "id", candidates, settings)
    monkeypatch.setattr(bounded, "TASK_ROWS", 90)
    monkeypatch.setattr(growth, "_HISTOGRAMS_IN_ONE_PLACE", 9)
    partitioned_forest = grow_forest(rows.repartition(3), "id", candidates, settings)
    np.testing.assert_allclose(
        collect_predictions(rows, partitioned_forest),
        collect_predictions(rows, baseline_forest),
    )
    nodes = merged(baseline_forest.top, *unpack([baseline_forest.subtrees.toArrow()]))
    assert (
        len(baseline_forest.top) == settings.trees
        and len(nodes) == baseline_forest.node_count
    )
    assert depths(nodes["key"]).max() <= settings.max_depth
    assert nodes["weight"][nodes["slot"] != LEAF].min() >= 40
    importances = baseline_forest.importances()
    assert (
        max(importances, key=importances.get) == "kind_c" and importances["flat"] == 0
    )
    assert sum(importances.values()) == pytest.approx(1)


def test_bootstrap_samples_are_independent_draws_with_replacement():
    settings = replace(TREE_SETTINGS, trees=2)
    seeds = np.random.default_rng(11).integers(2**53, size=100_000, dtype="u8")
    first = settings.draws(seeds, 0)
    second = settings.draws(seeds, 1)
    assert (first.mean(), first.var(), (first == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_forest_trained_on_one_row_predicts_its_target_even_for_unseen_categories(rows):
    single_row_df = rows.where("id = 0")
    forest = grow_forest(
        single_row_df,
        "id",
        SplitCandidates.fit(single_row_df, ["x"], ["kind"], "y"),
        replace(TREE_SETTINGS, trees=20),
    )
    np.testing.assert_allclose(collect_predictions(rows, forest), TABLE["y"][0])


@pytest.mark.parametrize("settings", [YIELD_TREE_SETTINGS, YIELD_FOREST_SETTINGS])
def test_splits_ten_row_node_regardless_of_table_size(spark, settings):
    df = spark.range(170_000).selectExpr(
        "id", "double(id % 2) AS x", "if(id < 10, 'rare', 'usual') AS kind"
    )
    df = df.selectExpr("*", "if(id < 10, 50 + 10 * x, 1) AS y")
    forest = grow_forest(
        df, "id", SplitCandidates.fit(df, ["x"], ["kind"], "y"), settings
    )
    np.testing.assert_allclose(
        collect_predictions(df.where("id < 2"), forest), [50, 60], atol=0.5
    )


def test_predictions_match_when_forest_exceeds_broadcast_limit(
    spark, rows, candidates, monkeypatch, tmp_path
):
    monkeypatch.setattr(bounded, "TASK_ROWS", 150)
    forest = grow_forest(rows, "id", candidates, replace(TREE_SETTINGS, trees=4))
    path = str(tmp_path / "forest")
    scoring_df = rows.union(
        spark.range(400, 1_000).selectExpr("id", "1D", "1D", "'a'", "double(NULL)")
    )
    expected = [
        collect_predictions(scoring_df, forest.pruned(depth)) for depth in (1, 6)
    ]
    save_model(spark, forest, path)
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(bounded, "broadcast")
    reloaded = load_model(spark, Forest, path)
    np.testing.assert_array_equal(
        [collect_predictions(scoring_df, reloaded.pruned(d)) for d in (1, 6)], expected
    )
    assert reloaded.transform(scoring_df.limit(0), "guess").isEmpty()


def test_session_caches_loaded_model_until_it_changes(
    spark, rows, candidates, tmp_path
):
    tree = grow_forest(rows, "id", candidates, TREE_SETTINGS)
    path = str(tmp_path / "tree")
    save_model(spark, tree, path)
    assert load_or_fit(spark, Forest, path, None) is load_or_fit(
        spark, Forest, path, None
    )
    save_model(spark, tree.pruned(2), path)
    assert load_or_fit(spark, Forest, path, None).max_depth == 2
