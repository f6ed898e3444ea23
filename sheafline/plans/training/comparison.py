"""End-to-end pipeline that trains the serving model and compares it with alternative regressors."""

from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RECORD_ID, TARGET
from sheafline.models.linear import LinearModel, linear_problem
from sheafline.models.trees.forest import Forest
from sheafline.models.trees.growth import grow_on_blocks, training_blocks
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators.bounded import as_dicts, balanced, create_local_dataframe
from sheafline.operators.encoding import FeatureSpace, fit_numeric_space
from sheafline.operators.metrics import regression_scores
from sheafline.operators.sampling import SPLIT, held_out_rows, training_rows, with_split
from sheafline.plans.records import clean_records
from sheafline.plans.training.linear import RIDGE_PENALTIES
from sheafline.plans.training.timing import timed
from sheafline.plans.training.trees import (
    YIELD_FOREST_SETTINGS,
    YIELD_TREE_SETTINGS,
    get_serving_forest_path,
)
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import save_and_cache_model

CHAMPION_MODEL = "forest"

# Maps each model name to (model, model-specific training seconds, shared preprocessing seconds).
FitResults = dict[str, tuple[LinearModel | Forest, float, float]]


def train_and_compare_regressors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Clean and split the records, train four regressors, compare them and save the forest.

    Writes ``clean_records``, their ``splits``, the ``comparison`` with training times, and
    ``summary.json``. The forest is always the champion, and becomes the store's serving model.
    Preprocessing time shared by two models counts towards both, and is also reported as
    ``shared_seconds``.
    """
    outputs = OutputStore(spark, output_dir)
    cleaned = outputs.table("clean_records", clean_records(spark, data_dir))
    records = outputs.table("splits", with_split(cleaned, RECORD_ID), [SPLIT])
    train_df = training_rows(records)
    feature_space, candidates = run_concurrently(
        spark,
        lambda: fit_numeric_space(train_df, NUMERIC_FEATURES),
        lambda: SplitCandidates.fit(
            train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, TARGET
        ),
    )
    feature_space = FeatureSpace.of(
        feature_space.scaler, candidates.categories, feature_space.row_count
    )
    linear_fits, tree_fits = run_concurrently(
        spark,
        lambda: _fit_linear_models(train_df, feature_space),
        lambda: _fit_tree_models(train_df, candidates),
    )
    fits = linear_fits | tree_fits
    champion, *_ = fits[CHAMPION_MODEL]
    comparison, _ = run_concurrently(
        spark,
        lambda: _compare_models(held_out_rows(records), fits, feature_space.row_count),
        lambda: save_and_cache_model(
            spark, champion, get_serving_forest_path(spark, data_dir, store_dir)
        ),
    )
    model_metrics = as_dicts(comparison)
    summary = {
        "champion": CHAMPION_MODEL,
        "rows": {
            "train": feature_space.row_count,
            "test": model_metrics[0]["test_rows"],
        },
        "training_levels": {c.column: len(c.levels) for c in feature_space.categories},
        "models": model_metrics,
    }
    outputs.small_csv("comparison", comparison)
    outputs.report("summary", summary)
    return comparison.drop("training_seconds", "shared_seconds")


def _fit_linear_models(train_df: DataFrame, feature_space: FeatureSpace) -> FitResults:
    """Fit OLS and ridge regression from a shared Gram matrix."""
    start_time = perf_counter()
    with linear_problem(train_df, RECORD_ID, feature_space, TARGET) as problem:
        shared_seconds = perf_counter() - start_time
        return {
            "ols": (*timed(problem.least_squares), shared_seconds),
            "ridge": (
                *timed(lambda: problem.tuned_ridge(RIDGE_PENALTIES)[1]),
                shared_seconds,
            ),
        }


def _fit_tree_models(train_df: DataFrame, candidates: SplitCandidates) -> FitResults:
    """Fit the decision tree and the forest concurrently, sharing bins and training blocks."""
    with training_blocks(train_df, RECORD_ID, candidates) as blocks:
        _, shared_seconds = timed(blocks.frame.count)
        tree_fit, forest_fit = run_concurrently(
            train_df.sparkSession,
            lambda: timed(grow_on_blocks, blocks, candidates, YIELD_TREE_SETTINGS),
            lambda: timed(grow_on_blocks, blocks, candidates, YIELD_FOREST_SETTINGS),
        )
    return {
        "tree": (*tree_fit, shared_seconds),
        CHAMPION_MODEL: (*forest_fit, shared_seconds),
    }


def _compare_models(test_df: DataFrame, fits: FitResults, train_rows: int) -> DataFrame:
    test_df = balanced(test_df, RECORD_ID, train_rows)
    input_columns = test_df.drop(TARGET).columns
    for name, (model, *_) in fits.items():
        if name != CHAMPION_MODEL:
            test_df = model.transform(test_df, name)
    # Scoring with the champion may shuffle rows, so run it last, when input columns can be dropped.
    test_df = fits[CHAMPION_MODEL][0].transform(
        test_df, CHAMPION_MODEL, drop=input_columns
    )
    scores = regression_scores(test_df, TARGET, {name: col(name) for name in fits})
    rows = [
        (
            name,
            train_rows,
            s.rows,
            s.r2,
            s.rmse,
            s.mae,
            name == CHAMPION_MODEL,
            fit_seconds + shared_seconds,
            shared_seconds,
        )
        for (name, s), (_, fit_seconds, shared_seconds) in zip(
            scores.items(), fits.values()
        )
    ]
    return create_local_dataframe(
        test_df.sparkSession,
        rows,
        "model string, train_rows bigint, test_rows bigint, r2 double, rmse double, mae double, "
        "is_champion boolean, training_seconds double, shared_seconds double",
    )
