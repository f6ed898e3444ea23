"""Recommend the lowest fertilizer dose that gives a near-optimal predicted yield."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from sheafline.operators.ordering import ordered_list
from sheafline.plans.serving.scenarios import DEFAULTS, farm_requests
from sheafline.plans.training.trees import load_or_fit_serving_forest
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

# Default values for fields missing from a dosage request.
DOSAGE_DEFAULTS = DEFAULTS | {
    "crop": "Wheat",
    "season": "Rabi",
    "annual_rainfall": 1100.0,
    "fertilizer": 90000.0,
    "pesticide": 700.0,
}
DOSE_CHANGES_PCT = (-60, -40, -20, 0, 20, 40, 60)

# A dose is near-optimal if it reaches this fraction of the maximum predicted yield.
NEAR_OPTIMAL_RATIO = 0.985


def optimize_dosage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score seven doses for each 'optimize' request and recommend the lowest near-optimal one.

    Pesticide changes by one fifth of the percentage change in fertilizer. Writes
    ``recommendations`` as JSON, each with its baseline yield, recommended doses, a summary
    sentence and the dose-response curve.
    """
    forest = load_or_fit_serving_forest(spark, data_dir, store_dir)
    scenarios = _expand_dose_scenarios(
        farm_requests(spark, data_dir, "optimize", DOSAGE_DEFAULTS)
    )
    unused_columns = scenarios.drop(
        "request_id", "change_pct", "fertilizer", "pesticide"
    ).columns
    curves = forest.transform(scenarios, "predicted_yield", drop=unused_columns).select(
        "request_id",
        "change_pct",
        col("fertilizer").alias("fertilizer_kg"),
        col("pesticide").alias("pesticide_kg"),
        "predicted_yield",
    )
    curves = materialize(_flag_recommended_doses(curves))
    OutputStore(spark, output_dir).json_lines(
        "recommendations", _recommendations(curves)
    )
    return curves


def _expand_dose_scenarios(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``change_pct``, with adjusted doses."""
    multiplier = 1 + col("change_pct") / 100
    doses = {
        "fertilizer": greatest(col("fertilizer") * multiplier, lit(0.0)),
        "pesticide": greatest(col("pesticide") * (0.8 + 0.2 * multiplier), lit(0.0)),
    }
    changes = explode(lit(list(DOSE_CHANGES_PCT)))
    return requests.withColumn("change_pct", changes).withColumns(doses)


def _flag_recommended_doses(curves: DataFrame) -> DataFrame:
    """Add ``is_peak``, ``is_recommended`` and ``advice``; each window partition has seven rows."""
    request_window = Window.partitionBy("request_id")
    change, predicted, peak = map(col, ("change_pct", "predicted_yield", "peak"))

    def min_change_reaching(threshold: Column) -> Column:
        return F.min(when(predicted >= threshold, change)).over(request_window)

    recommended_change = zeroifnull(min_change_reaching(NEAR_OPTIMAL_RATIO * peak))
    advice = when(recommended_change < 0, "Optimize Dosage").when(
        recommended_change > 0, "Nutrient Boost"
    )
    return curves.withColumn("peak", F.max(predicted).over(request_window)).select(
        *curves.columns,
        (change == min_change_reaching(peak)).alias("is_peak"),
        (change == recommended_change).alias("is_recommended"),
        advice.otherwise("Optimal Dosage").alias("advice"),
    )


def _recommendations(curves: DataFrame) -> DataFrame:
    point = struct(
        *(name for name in curves.columns if name not in ("request_id", "advice"))
    )
    summary_sql = (
        "format_string('%s: apply %,.0f kg of fertilizer (%+d%%) for a predicted %.2f t/ha.',"
        " advice, recommended.fertilizer_kg, recommended.change_pct, recommended.predicted_yield)"
    )
    return (
        curves.groupBy("request_id", "advice")
        .agg(ordered_list(point, "change_pct").alias("curve"))
        .withColumn(
            "recommended", expr("filter(curve, point -> point.is_recommended)[0]")
        )
        .selectExpr(
            "request_id",
            f"curve[{DOSE_CHANGES_PCT.index(0)}].predicted_yield AS baseline_yield",
            "recommended",
            f"{summary_sql} AS summary",
            "curve",
        )
    )
