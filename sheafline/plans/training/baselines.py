"""Evaluation metrics for a baseline model that predicts each crop's training mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from sheafline.columns import RECORD_ID, TARGET
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.joins import Lookup
from sheafline.operators.metrics import (
    class_scores,
    probability_scores,
    regression_scores,
)
from sheafline.operators.sampling import held_out_rows, training_rows
from sheafline.plans.records import labelled_records, split_records
from sheafline.plans.training.high_yield import CLASS_NAMES


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-crop mean yield baseline on the test set by R2, MSE, RMSE and MAE."""
    records = split_records(spark, data_dir)
    overall_mean = training_rows(records).agg(avg(TARGET)).first()[0]
    predictions = _predict_crop_means(records, TARGET, overall_mean)
    scores = regression_scores(predictions, TARGET, {"baseline": col("guess")})
    return create_local_dataframe(
        spark,
        scores.values(),
        "test_rows bigint, r2 double, mse double, rmse double, mae double",
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the per-crop high-yield rate baseline by accuracy, exact ROC AUC and log loss."""
    scores = probability_scores(_predict_high_yield_baseline(spark, data_dir))
    return scores.withColumnRenamed("rows", "test_rows")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per yield class for the per-crop majority-class baseline."""
    return class_scores(_predict_high_yield_baseline(spark, data_dir), CLASS_NAMES)


def _predict_high_yield_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _predict_crop_means(
        labelled_records(spark, data_dir), "label", unseen=0.5
    )
    return predictions.selectExpr(
        "label", "guess AS probability", "int(guess > 0.5) AS predicted"
    )


def _predict_crop_means(
    records: DataFrame, target_column: str, unseen: float | None
) -> DataFrame:
    """Return test rows with ``guess`` set to the crop's training mean, defaulting to ``unseen``."""
    crop_means = (
        training_rows(records).groupBy("crop").agg(avg(target_column).alias("guess"))
    )
    predictions = Lookup.measured(crop_means).join(
        held_out_rows(records), ["crop"], RECORD_ID, "left"
    )
    return predictions.withColumn("guess", coalesce("guess", lit(unseen)))
