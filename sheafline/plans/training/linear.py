"""Linear models of yield: least squares, ridge and lasso."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    FARM_INPUTS,
    MEASURES,
    NUMERIC_FEATURES,
    RECORD_ID,
    TARGET,
)
from sheafline.models.linear import linear_problem
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.cleaning import drop_incomplete
from sheafline.operators.encoding import (
    fit_numeric_space,
    fit_one_hot_space,
    fit_standardised_space,
)
from sheafline.operators.metrics import regression_scores
from sheafline.operators.sampling import (
    held_out_rows,
    materialize_with_split,
    training_rows,
)
from sheafline.plans.records import raw_records, split_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import save_model

RIDGE_PENALTIES = tuple(10 ** (-2 + 5 * i / 19) for i in range(20))
LASSO_PENALTY = 0.1
SAMPLE_FARM = {
    "area": 1000,
    "annual_rainfall": 1250,
    "fertilizer": 85000,
    "pesticide": 120,
}


def fit_multilinear_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress yield on four farm inputs; return coefficients, test metrics and a sample prediction.

    Inputs are standardised for numerical accuracy; coefficients are reported in the original units.
    """
    measures_df = raw_records(spark, data_dir).select(RECORD_ID, *MEASURES)
    records = materialize_with_split(drop_incomplete(measures_df, MEASURES), RECORD_ID)
    space = fit_numeric_space(training_rows(records), FARM_INPUTS)
    with linear_problem(training_rows(records), RECORD_ID, space, TARGET) as problem:
        model = problem.least_squares()
    metrics = regression_scores(
        held_out_rows(records), TARGET, {"fit": model.prediction()}
    )["fit"]
    scalings = space.scaler.scalings
    slopes = {
        s.column: weight / s.divisor for s, weight in zip(scalings, model.coefficients)
    }
    intercept = model.intercept - sum(slopes[s.column] * s.centre for s in scalings)
    sample_prediction = intercept + sum(
        slopes[name] * value for name, value in SAMPLE_FARM.items()
    )
    row = (space.row_count, metrics.rows, intercept, *slopes.values())
    return create_local_dataframe(
        spark,
        [(*row, metrics.mse, metrics.rmse, metrics.mae, metrics.r2, sample_prediction)],
        "train_rows bigint, test_rows bigint, intercept double, coef_area double, "
        "coef_annual_rainfall double, coef_fertilizer double, coef_pesticide double, "
        "mse double, rmse double, mae double, r2 double, sample_prediction double",
    )


def compare_linear_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare least squares with ridge regression tuned by leave-one-out cross-validation.

    Writes ``comparison`` as CSV and saves ``ridge_model`` with its preprocessing.
    """
    records = split_records(spark, data_dir)
    space = fit_one_hot_space(
        training_rows(records), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    with linear_problem(training_rows(records), RECORD_ID, space, TARGET) as problem:
        ols, (alpha, ridge) = problem.least_squares(), problem.tuned_ridge(
            RIDGE_PENALTIES
        )
    predictions = {
        ("ols", None): ols.prediction(),
        ("ridge", alpha): ridge.prediction(),
    }
    scores = regression_scores(held_out_rows(records), TARGET, predictions)
    comparison_df = create_local_dataframe(
        spark,
        [
            (*key, metrics.r2, metrics.rmse, metrics.mae)
            for key, metrics in scores.items()
        ],
        "model string, alpha double, r2 double, rmse double, mae double",
    )
    outputs = OutputStore(spark, output_dir)
    outputs.small_csv("comparison", comparison_df)
    save_model(spark, ridge, outputs.path("ridge_model"))
    return comparison_df


def ridge_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact leave-one-out MSE of ridge regression for each of twenty penalties."""
    train_df = training_rows(split_records(spark, data_dir))
    space = fit_one_hot_space(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    with linear_problem(train_df, RECORD_ID, space, TARGET) as problem:
        errors = problem.leave_one_out_errors(RIDGE_PENALTIES)
    best_index = int(errors.argmin())
    return create_local_dataframe(
        spark,
        [
            (i, alpha, errors[i], i == best_index)
            for i, alpha in enumerate(RIDGE_PENALTIES)
        ],
        "alpha_no int, alpha double, loo_mse double, is_best boolean",
    )


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso on standardised features and return its coefficients, flagging nonzero ones."""
    train_df = training_rows(split_records(spark, data_dir))
    space = fit_standardised_space(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    with linear_problem(train_df, RECORD_ID, space, TARGET) as problem:
        model = problem.lasso(LASSO_PENALTY)
    weights = model.coefficients.tolist()
    return create_local_dataframe(
        spark,
        [
            (name, weight, model.intercept, weight != 0)
            for name, weight in zip(space.names, weights)
        ],
        "feature string, coefficient double, intercept double, is_selected boolean",
    )
