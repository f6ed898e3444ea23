"""Measure the effect of feature scaling on each model family."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    RECORD_ID,
    TARGET,
    VALUE_COLUMNS,
)
from sheafline.models.kernel_svm import fit_kernel_svm
from sheafline.models.kmeans import fit_kmeans, compute_mean_silhouettes
from sheafline.models.linear import LinearModel, LinearProblem, fit_linear
from sheafline.models.logistic import fit_logistic
from sheafline.models.nearest_vote import fit_nearest_vote
from sheafline.models.neural_net import fit_neural_net
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.encoding import FeatureSpace, fit_standardised_space
from sheafline.operators.matrices import packed_blocks
from sheafline.operators.metrics import accuracy, regression_scores
from sheafline.operators.quantiles import exact_medians
from sheafline.operators.sampling import (
    held_out_rows,
    materialize_with_split,
    training_rows,
)
from sheafline.operators.scaling import column_moments, fill_nulls
from sheafline.plans.records import tidy_records, with_label
from sheafline.plans.training.linear import LASSO_PENALTY
from sheafline.plans.training.timing import timed
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore

CLUSTER_COUNT = 3
RIDGE_PENALTY = 1.0

_METRICS = {
    "classification": "accuracy",
    "clustering": "silhouette",
    "regression": "r2",
}


class TrialResult(NamedTuple):
    """Evaluation score and training time of one trial."""

    score: float | None
    training_seconds: float


# Trains and evaluates one model, given labelled records with a train/test split and a feature space.
Trial = Callable[[DataFrame, FeatureSpace], TrialResult]


def scaling_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate seven models on raw and standardised features, and write ``scores`` as CSV.

    Uses all records, with nulls imputed by the median, and trains every model on the full training
    set. A model's two runs execute concurrently on the cluster, so their times are comparable.
    """
    records = tidy_records(spark, data_dir).select(RECORD_ID, *VALUE_COLUMNS)
    imputed_df = fill_nulls(records, exact_medians(records, NUMERIC_COLUMNS))
    records, _ = with_label(materialize_with_split(imputed_df, RECORD_ID))
    scaled_space = fit_standardised_space(
        training_rows(records), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    spaces = {False: scaled_space.unscaled(), True: scaled_space}
    rows = []
    for (task, model_name), trial in _build_trials().items():
        runs = [partial(trial, records, space) for space in spaces.values()]
        for is_scaled, result in zip(spaces, run_concurrently(spark, *runs)):
            rows.append((task, model_name, is_scaled, _METRICS[task], *result))
    scores_df = create_local_dataframe(
        spark,
        rows,
        "task string, model string, is_scaled boolean, metric string, score double, "
        "training_seconds double",
    )
    OutputStore(spark, output_dir).small_csv("scores", scores_df)
    return scores_df


def _build_trials() -> dict[tuple[str, str], Trial]:
    return {
        ("classification", "nearest neighbours"): partial(
            _run_classification_trial, fit_nearest_vote
        ),
        ("classification", "kernel svm"): _run_kernel_svm_trial,
        ("classification", "logistic regression"): partial(
            _run_classification_trial, fit_logistic
        ),
        ("classification", "neural net"): partial(
            _run_classification_trial, fit_neural_net
        ),
        ("clustering", "k-means"): _run_clustering_trial,
        ("regression", "ridge"): partial(
            _run_regression_trial, lambda problem: problem.ridge(RIDGE_PENALTY)
        ),
        ("regression", "lasso"): partial(
            _run_regression_trial, lambda problem: problem.lasso(LASSO_PENALTY)
        ),
    }


def _run_classification_trial(
    fit: Callable, records: DataFrame, space: FeatureSpace
) -> TrialResult:
    model, seconds = timed(fit, training_rows(records), RECORD_ID, space, "label")
    return TrialResult(accuracy(model.transform(held_out_rows(records))), seconds)


def _run_kernel_svm_trial(records: DataFrame, space: FeatureSpace) -> TrialResult:
    """Run the SVM with gamma = 1 / total feature variance, so raw features are compared fairly."""
    moments = column_moments(
        training_rows(records).select(space.scaler.scaled()), NUMERIC_FEATURES
    )
    variance = (
        sum(m.deviation**2 for m in moments.values())
        + space.width
        - space.numeric_width
    )
    return _run_classification_trial(
        partial(fit_kernel_svm, gamma=1 / (variance or 1.0)), records, space
    )


def _run_clustering_trial(records: DataFrame, space: FeatureSpace) -> TrialResult:
    train_df = training_rows(records)
    with packed_blocks(
        train_df, RECORD_ID, space.point(), space.row_count
    ) as compact_blocks:
        blocks = compact_blocks.viewed_through(space.expand)
        models, seconds = timed(fit_kmeans, blocks, [CLUSTER_COUNT])
        return TrialResult(
            compute_mean_silhouettes(blocks, models)[CLUSTER_COUNT], seconds
        )


def _run_regression_trial(
    solve: Callable[[LinearProblem], LinearModel],
    records: DataFrame,
    space: FeatureSpace,
) -> TrialResult:
    model, seconds = timed(
        fit_linear, training_rows(records), RECORD_ID, space, TARGET, solve
    )
    scores = regression_scores(
        held_out_rows(records), TARGET, {"model": model.prediction()}
    )
    return TrialResult(scores["model"].r2, seconds)
