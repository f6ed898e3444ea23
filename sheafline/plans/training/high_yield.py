"""Binary classifiers that predict whether a record's yield is at or above the median."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    RECORD_ID,
    TARGET,
)
from sheafline.models.kernel_svm import fit_kernel_svm
from sheafline.models.logistic import fit_logistic
from sheafline.models.nearest_vote import fit_nearest_vote
from sheafline.models.neural_net import fit_neural_net
from sheafline.operators.bounded import as_dicts
from sheafline.operators.encoding import FeatureSpace, fit_standardised_space
from sheafline.operators.metrics import class_scores, probability_scores
from sheafline.operators.sampling import (
    held_out_rows,
    materialize_with_split,
    training_rows,
)
from sheafline.operators.scaling import fit_imputed_standard
from sheafline.plans.exploration.shapes import rate_by_rainfall
from sheafline.plans.records import labelled_records, tidy_records, with_label
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

CLASS_NAMES = ("Standard Yield", "High Yield")


def classify_high_yield(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the test set using logistic regression on the numeric features.

    Writes the training set's ``rate_by_rainfall`` as CSV, and ``validation.json`` with the yield
    threshold, the training set's positive class rate, and overall and per-class metrics.
    """
    records = (
        tidy_records(spark, data_dir)
        .select(RECORD_ID, *NUMERIC_COLUMNS)
        .dropna(subset=[TARGET])
    )
    records, threshold = with_label(materialize_with_split(records, RECORD_ID))
    train_df = training_rows(records)
    outputs = OutputStore(spark, output_dir)
    scaler, (train_count, positive_rate), _ = run_concurrently(
        spark,
        lambda: fit_imputed_standard(train_df, NUMERIC_FEATURES),
        train_df.agg(count("*"), avg("label")).first,
        lambda: outputs.csv("rate_by_rainfall", rate_by_rainfall(train_df)),
    )
    model = fit_logistic(
        train_df, RECORD_ID, FeatureSpace.of(scaler, (), train_count), "label"
    )
    scored_df = model.transform(held_out_rows(records))
    scored_df = materialize(
        scored_df.select(RECORD_ID, "label", "probability", "predicted")
    )
    overall_metrics, class_metrics = run_concurrently(
        spark,
        lambda: probability_scores(scored_df).first().asDict(),
        lambda: as_dicts(class_scores(scored_df, CLASS_NAMES)),
    )
    label_stats = {"yield_threshold": threshold, "training_high_share": positive_rate}
    outputs.report(
        "validation", {**label_stats, **overall_metrics, "classes": class_metrics}
    )
    return scored_df


def knn_high_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set using exact k-nearest neighbours with k = 5."""
    return _evaluate_classifier(spark, data_dir, fit_nearest_vote, "high_votes")


def kernel_svm_high_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set using a support vector machine with a Gaussian (RBF) kernel."""
    return _evaluate_classifier(spark, data_dir, fit_kernel_svm, "margin")


def neural_net_high_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set using a neural network with one hidden layer."""
    return _evaluate_classifier(spark, data_dir, fit_neural_net, "probability")


def _evaluate_classifier(
    spark: SparkSession, data_dir: str, fit: Callable, score_col: str
) -> DataFrame:
    """Fit on the standardised training set and return test predictions with ``score_col``."""
    records = labelled_records(spark, data_dir)
    space = fit_standardised_space(
        training_rows(records), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    model = fit(training_rows(records), RECORD_ID, space, "label")
    return model.transform(held_out_rows(records)).select(
        RECORD_ID, "label", score_col, "predicted"
    )
