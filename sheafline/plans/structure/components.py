"""PCA on the measures of all records, with median imputation for missing values."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sheafline.columns import MEASURES, RECORD_ID
from sheafline.models.pca import (
    PrincipalComponents,
    explained_variance_ratio,
    scaled_covariance,
)
from sheafline.operators.bounded import as_dicts, create_local_dataframe
from sheafline.operators.scaling import Scaler, fit_imputed_standard
from sheafline.plans.records import tidy_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import save_model

RETAINED_COMPONENTS = 2
VARIANCE_THRESHOLDS = (0.8, 0.9, 0.95)

# The lowest-loading feature is reported as ``counterweight`` only above this absolute loading.
LOADING_THRESHOLD = 0.3

_ERROR_TOLERANCE = 1e-12


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit PCA on the five measures and return explained variance, loadings and retention criteria.

    Saves the ``model`` with its medians and scaling, and writes ``summary.json``, which adds the
    reconstruction errors and the regression check.
    """
    model, covariance = _fit_pca(tidy_records(spark, data_dir))
    components = _describe_components(spark, model)
    outputs = OutputStore(spark, output_dir)
    save_model(spark, model, outputs.path("model"))
    outputs.report(
        "summary",
        {
            "record_count": model.row_count,
            "features": MEASURES,
            "components": as_dicts(components),
            "reconstruction_errors": _compute_reconstruction_errors(model),
            "regression_check": _evaluate_pca_regression(model, covariance),
        },
    )
    return components


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the first two components and compute its reconstruction error."""
    records = tidy_records(spark, data_dir)
    pc1, pc2, *dropped_scores = _fit_pca(records)[0].scores()
    residual_mse = sum(score**2 for score in dropped_scores) / len(MEASURES)
    return records.select(
        RECORD_ID,
        pc1.alias("pc1"),
        pc2.alias("pc2"),
        residual_mse.alias("residual_mse"),
    )


def pca_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean squared reconstruction error for one to five retained components."""
    model, _ = _fit_pca(tidy_records(spark, data_dir))
    return create_local_dataframe(
        spark,
        _compute_reconstruction_errors(model).items(),
        "components int, mse double",
    )


def pca_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the R2 of a linear yield regression on all four features and on two components."""
    model, covariance = _fit_pca(tidy_records(spark, data_dir))
    row = (model.row_count, *_evaluate_pca_regression(model, covariance).values())
    return create_local_dataframe(
        spark, [row], "record_count bigint, r2_all double, r2_two_components double"
    )


def _fit_pca(records: DataFrame) -> tuple[PrincipalComponents, np.ndarray]:
    scaler = fit_imputed_standard(records, MEASURES)
    covariance, row_count = scaled_covariance(records, scaler)
    return PrincipalComponents.of(scaler, covariance, row_count), covariance


def _describe_components(spark: SparkSession, model: PrincipalComponents) -> DataFrame:
    components_needed = [
        model.needed_for(threshold) for threshold in VARIANCE_THRESHOLDS
    ]
    ratios, rows = model.variance_ratios, []
    for index, (eigenvalue, loadings) in enumerate(
        zip(model.eigenvalues.tolist(), model.loadings)
    ):
        variance_stats = eigenvalue, ratios[index], ratios[: index + 1].sum()
        top_feature = MEASURES[np.abs(loadings).argmax()]
        min_loading_feature = (
            MEASURES[loadings.argmin()]
            if abs(loadings.min()) > LOADING_THRESHOLD
            else None
        )
        kaiser_keep = eigenvalue >= 1 or index == 0
        rows.append(
            (
                index + 1,
                *variance_stats,
                loadings,
                top_feature,
                min_loading_feature,
                kaiser_keep,
                *components_needed,
            )
        )
    return create_local_dataframe(
        spark,
        rows,
        "component int, eigenvalue double, variance_ratio double, cumulative_ratio double, "
        "loadings array<double>, driver string, counterweight string, kaiser_keep boolean, "
        "needed_80 int, needed_90 int, needed_95 int",
    )


def _compute_reconstruction_errors(model: PrincipalComponents) -> dict[int, float]:
    errors = {k: model.reconstruction_error(k) for k in range(1, len(MEASURES) + 1)}
    return {
        k: 0.0 if error < _ERROR_TOLERANCE else error for k, error in errors.items()
    }


def _evaluate_pca_regression(
    model: PrincipalComponents, covariance: np.ndarray
) -> dict[str, float | None]:
    """Compute R2 on all components and on two, excluding the target (the last measure) from PCA."""
    feature_pca = PrincipalComponents.of(
        Scaler(model.scaler.scalings[:-1]), covariance[:-1, :-1], model.row_count
    )
    return {
        "r2_all": explained_variance_ratio(covariance, feature_pca.components),
        "r2_two_components": explained_variance_ratio(
            covariance, feature_pca.components[:RETAINED_COMPONENTS]
        ),
    }
