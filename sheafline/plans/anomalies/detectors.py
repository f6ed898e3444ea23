"""Four outlier detectors over the same robustly scaled features; each flags its top 2.5%."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheafline.columns import INTENSITY_COLUMNS, MEASURES, RECORD_ID
from sheafline.functions.agronomy import compute_input_intensities
from sheafline.models.isolation import IsolationForest, fit_isolation_forest
from sheafline.models.one_class import fit_one_class_svm
from sheafline.models.robust_covariance import fit_robust_ellipsoid
from sheafline.operators.bounded import balanced
from sheafline.operators.cleaning import missing_count, missing_to_null
from sheafline.operators.distributions import grouped_histograms
from sheafline.operators.matrices import Blocks, packed_blocks
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.nearest import outlier_factors
from sheafline.operators.quantiles import exact_quantiles
from sheafline.operators.scaling import Scaler, fit_imputed_robust
from sheafline.plans.records import raw_records
from sheafline.sources.outputs import open_store
from sheafline.sources.saved_models import load_or_fit, save_and_cache_model
from sheafline.sources.storage import materialize

DIAGNOSTIC_COLUMNS = (*MEASURES, *INTENSITY_COLUMNS)

CONTAMINATION = 0.025
ISOLATION_TREES = 150
LOF_NEIGHBOURS = 25
ROBUST_SUPPORT = 0.85
SCORE_BINS = 45


@dataclass(frozen=True)
class IsolationScreen:
    """A fitted pipeline for new records: median imputation, scaling, forest and score threshold."""

    scaler: Scaler
    forest: IsolationForest
    threshold: float

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Score and flag raw records, batch or streaming, and count their imputed features."""
        features_df = with_diagnostics(raw_df)
        return features_df.select(
            RECORD_ID,
            missing_count(features_df, DIAGNOSTIC_COLUMNS).alias("filled_count"),
            self.forest.score(self.scaler.point()).alias("score"),
        ).withColumn("is_outlier", col("score") > self.threshold)


class Detectors:
    """Fits outlier detectors on a shared, materialized set of scaled feature vectors."""

    def __init__(self, raw_df: DataFrame):
        features_df = with_diagnostics(raw_df)
        self.count = raw_df.count()
        self.scaler = fit_imputed_robust(features_df, DIAGNOSTIC_COLUMNS, self.count)
        point = self.scaler.point().alias("point")
        points_df = features_df.select(col(RECORD_ID).alias("id"), point)
        self.points = materialize(balanced(points_df, "id", self.count))

    def blocks(self) -> AbstractContextManager[Blocks]:
        """Pack the feature vectors into blocks for the multi-pass detectors."""
        return packed_blocks(self.points, "id", col("point"), self.count)

    def isolation_forest(self) -> IsolationForest:
        """Fit the isolation forest."""
        return fit_isolation_forest(
            self.points.select("id", "point"), self.count, ISOLATION_TREES
        )

    def outlier_factors(self) -> DataFrame:
        """Return each point's ``id`` and local ``outlier_factor``."""
        return outlier_factors(
            self.points, Metric(len(DIAGNOSTIC_COLUMNS)), LOF_NEIGHBOURS
        )

    def robust_distance(self, blocks: Blocks) -> Column:
        """Fit the robust covariance model and return its score expression for ``point``."""
        return fit_robust_ellipsoid(self.points, blocks, ROBUST_SUPPORT).score("point")

    def boundary_distance(self, blocks: Blocks) -> Column:
        """Fit the one-class SVM and return its score expression for ``point``."""
        return fit_one_class_svm(blocks, CONTAMINATION).score("point")


def diagnostic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the per-hectare intensities and robustly scale the detectors' seven features."""
    features_df = with_diagnostics(raw_records(spark, data_dir))
    scaler = fit_imputed_robust(features_df, DIAGNOSTIC_COLUMNS, features_df.count())
    return features_df.select(RECORD_ID, *INTENSITY_COLUMNS, *scaler.scaled("_scaled"))


def isolation_forest_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each record with an isolation forest and save the fitted model to the store."""
    screen, flagged_df = _fit_screen(raw_records(spark, data_dir))
    save_and_cache_model(spark, screen, _screen_path(spark, data_dir, store_dir))
    return flagged_df


def isolation_score_histograms(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute histograms of the saved isolation forest's scores for inliers and outliers."""
    screen = load_or_fit_screen(spark, data_dir, store_dir)
    raw_df = raw_records(spark, data_dir)
    scores_df = materialize(screen.screen(balanced(raw_df, RECORD_ID, raw_df.count())))
    histograms_df = grouped_histograms(scores_df, "is_outlier", "score", SCORE_BINS)
    return histograms_df.withColumn("threshold", lit(screen.threshold))


def local_outlier_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record by local outlier factor: its neighbours' density relative to its own."""
    lof_df = Detectors(raw_records(spark, data_dir)).outlier_factors()
    return flag_top_scores(lof_df, {"outlier_factor": "is_outlier"})[0]


def robust_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record by its squared Mahalanobis distance under a robust covariance estimate."""
    detectors = Detectors(raw_records(spark, data_dir))
    with detectors.blocks() as blocks:
        scores_df = detectors.points.select(
            "id", detectors.robust_distance(blocks).alias("squared_distance")
        )
    return flag_top_scores(scores_df, {"squared_distance": "is_outlier"})[0]


def one_class_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record by how far it lies outside the one-class SVM decision boundary."""
    detectors = Detectors(raw_records(spark, data_dir))
    with detectors.blocks() as blocks:
        scores_df = detectors.points.select(
            "id", detectors.boundary_distance(blocks).alias("score")
        )
    return flag_top_scores(scores_df, {"score": "is_outlier"})[0]


def with_diagnostics(raw_df: DataFrame) -> DataFrame:
    """Add intensity columns; missing measures and undefined intensities become null."""
    return missing_to_null(raw_df, MEASURES).withColumns(compute_input_intensities())


def flag_top_scores(
    scores_df: DataFrame, flags: dict[str, str]
) -> tuple[DataFrame, dict[str, float]]:
    """Flag scores that exceed their column's exact 97.5th percentile.

    ``flags`` maps each score column to its flag column. Returns the flagged DataFrame, with ``id``
    renamed to ``record_id``, and the threshold for each score column.
    """
    scores_df = materialize(scores_df.withColumnRenamed("id", RECORD_ID))
    quantiles = exact_quantiles(scores_df, list(flags), [1 - CONTAMINATION])
    thresholds = {score_col: values[0] for score_col, values in quantiles.items()}
    return (
        scores_df.withColumns(
            {flag: col(s) > thresholds[s] for s, flag in flags.items()}
        ),
        thresholds,
    )


def load_or_fit_screen(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> IsolationScreen:
    """Load the saved ``IsolationScreen``, fitting it on all records first if it does not exist."""
    path = _screen_path(spark, data_dir, store_dir)
    return load_or_fit(
        spark,
        IsolationScreen,
        path,
        lambda: _fit_screen(raw_records(spark, data_dir))[0],
    )


def _fit_screen(raw_df: DataFrame) -> tuple[IsolationScreen, DataFrame]:
    detectors = Detectors(raw_df)
    forest = detectors.isolation_forest()
    scores_df = detectors.points.select("id", forest.score("point").alias("score"))
    flagged_df, thresholds = flag_top_scores(scores_df, {"score": "is_outlier"})
    return IsolationScreen(detectors.scaler, forest, thresholds["score"]), flagged_df


def _screen_path(spark: SparkSession, data_dir: str, store_dir: str | None) -> str:
    return open_store(spark, data_dir, store_dir).path("isolation_screen")
