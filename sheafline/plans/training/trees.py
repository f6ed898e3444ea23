"""Tree-based yield models, including the forest used by all scoring jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RECORD_ID, TARGET
from sheafline.models.trees.examples import TreeSettings
from sheafline.models.trees.forest import Forest
from sheafline.models.trees.growth import grow_forest
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators.bounded import balanced, create_local_dataframe
from sheafline.operators.metrics import regression_scores
from sheafline.operators.sampling import held_out_rows, training_rows
from sheafline.plans.records import split_records
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore, open_store
from sheafline.sources.saved_models import load_or_fit, save_and_cache_model, save_model
from sheafline.sources.storage import materialize

YIELD_FOREST_SETTINGS = TreeSettings(trees=100, max_depth=22, min_split_rows=2)
YIELD_TREE_SETTINGS = TreeSettings(trees=1, max_depth=15, min_split_rows=10)
MAX_DEPTH_GRID = (5, 10, 15, 20)


def train_yield_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Train the serving forest, save it to the store, and return its test set predictions.

    Writes the test metrics to ``scores.json`` and ``importances`` as CSV, in descending order.
    """
    records = split_records(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    forest = fit_trees(training_rows(records), YIELD_FOREST_SETTINGS)
    test_df = balanced(held_out_rows(records), RECORD_ID, forest.candidates.row_count)
    columns = [RECORD_ID, TARGET, "predicted_yield"]
    predictions_df, *_ = run_concurrently(
        spark,
        lambda: materialize(
            forest.transform(test_df, "predicted_yield").select(columns)
        ),
        lambda: save_and_cache_model(
            spark, forest, get_serving_forest_path(spark, data_dir, store_dir)
        ),
        lambda: outputs.small_csv(
            "importances", _rank_feature_importances(spark, forest)
        ),
    )
    scores = regression_scores(
        predictions_df, TARGET, {"forest": col("predicted_yield")}
    )
    outputs.report("scores", scores["forest"]._asdict())
    return predictions_df


def forest_feature_importances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank features by their share of the serving forest's total reduction in squared error."""
    return _rank_feature_importances(
        spark, load_or_fit_serving_forest(spark, data_dir, store_dir)
    )


def tree_depth_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare regression trees at four maximum depths and select the one with the lowest test MSE.

    Only the deepest tree is trained, since pruning it gives the shallower ones. Writes
    ``comparison`` as CSV and saves ``best_tree`` with its preprocessing.
    """
    records = split_records(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    full_tree = fit_trees(
        training_rows(records),
        replace(YIELD_TREE_SETTINGS, max_depth=max(MAX_DEPTH_GRID)),
    )
    test_df, predictions = held_out_rows(records), {}
    for depth in MAX_DEPTH_GRID:
        test_df = full_tree.pruned(depth).transform(test_df, f"at_depth_{depth}")
        predictions[depth] = col(f"at_depth_{depth}")
    scores = regression_scores(test_df, TARGET, predictions)
    best_depth = min(MAX_DEPTH_GRID, key=lambda depth: scores[depth].mse)
    comparison_df = create_local_dataframe(
        spark,
        [
            (depth, s.rows, s.r2, s.rmse, s.mae, depth == best_depth)
            for depth, s in scores.items()
        ],
        "max_depth int, test_rows bigint, r2 double, rmse double, mae double, is_best boolean",
    )
    outputs.small_csv("comparison", comparison_df)
    save_model(spark, full_tree.pruned(best_depth), outputs.path("best_tree"))
    return comparison_df


def fit_trees(train_df: DataFrame, settings: TreeSettings) -> Forest:
    """Fit trees that predict yield from the numeric features and all categorical levels."""
    candidates = SplitCandidates.fit(
        train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, TARGET
    )
    return grow_forest(train_df, RECORD_ID, candidates, settings)


def get_serving_forest_path(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> str:
    """Return the path of the serving forest in the store."""
    return open_store(spark, data_dir, store_dir).path("yield_forest")


def load_or_fit_serving_forest(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Forest:
    """Load the serving forest, or train and save it if it does not exist."""
    return load_or_fit(
        spark,
        Forest,
        get_serving_forest_path(spark, data_dir, store_dir),
        lambda: fit_trees(
            training_rows(split_records(spark, data_dir)), YIELD_FOREST_SETTINGS
        ),
    )


def _rank_feature_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    ranked = sorted(forest.importances().items(), key=lambda item: (-item[1], item[0]))
    rows = [(*item, rank) for rank, item in enumerate(ranked, start=1)]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, place int"
    )
