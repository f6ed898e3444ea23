"""Predictions, response curves and advisory reports for individual farm requests."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    format_string,
    inline,
    lit,
    struct,
    timestamp_add,
    unix_seconds,
)

from sheafline.columns import INTENSITY_COLUMNS
from sheafline.functions.agronomy import ADVISORY_RULE, SCORING_RULE
from sheafline.functions.coaching import RULE_SETS
from sheafline.functions.numbers import per_unit
from sheafline.models.trees.forest import Forest
from sheafline.plans.serving.scenarios import (
    ANSWER_FLOOR,
    INPUTS,
    REPORT_FLOOR,
    YIELD_BAND,
    farm_requests,
    with_band,
    with_quote,
)
from sheafline.plans.training.trees import load_or_fit_serving_forest
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

ZONE_IDS = (1, 2, 3)
SOIL_ZONES = ("High-Yield Intensive", "Rainfed Balanced", "Arid")
MIN_PROJECTION = 0.1

_FARM_COLUMNS = ("crop", "state", "season", "area")


class ResponseCurve(NamedTuple):
    """A heuristic yield multiplier, ``factor``, defined in SQL as a function of an input ``x``."""

    points: int
    low: str
    high: str
    factor: str
    applies: str = "true"

    def trace(self) -> Column:
        """Build an array of ``(x, factor, projected_yield)`` structs, or null if not applicable."""
        last_index = self.points - 1
        x = f"{self.low} + ({self.high} - {self.low}) * i / {last_index}"
        xs = f"transform(sequence(0, {last_index}), i -> {x})"
        projection = f"greatest({MIN_PROJECTION}, predicted_yield * ({self.factor}))"
        point = f"named_struct('x', x, 'factor', {self.factor}, 'projected_yield', {projection})"
        return expr(f"if({self.applies}, transform({xs}, x -> {point}), NULL)")


RESPONSE_CURVES = {
    "rain_linear": ResponseCurve(
        points=5,
        low="0.5 * annual_rainfall",
        high="1.5 * annual_rainfall",
        factor="0.7 + 0.3 * x / greatest(1, annual_rainfall)",
    ),
    "rain_wave": ResponseCurve(
        points=20,
        low="greatest(100, 0.4 * annual_rainfall)",
        high="1.8 * annual_rainfall",
        factor="1 + 0.3 * sin((x - 500) / 600)",
    ),
    "fertilizer": ResponseCurve(
        points=20,
        low="greatest(100, 0.2 * fertilizer)",
        high="2 * fertilizer",
        factor="0.7 + 0.5 * pow(x / fertilizer, 0.4)",
        applies="fertilizer > 0",
    ),
}


def predict_yield_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the yield, production, zone and three coaching tips for every 'predict' request.

    Writes ``answers`` as JSON, including the inputs, full tips and a rainfall sensitivity curve.
    """
    predictions = score_requests(
        farm_requests(spark, data_dir, "predict"),
        load_or_fit_serving_forest(spark, data_dir, store_dir),
    )
    predictions = materialize(predictions).withColumns(_doses_per_hectare())
    tips = {f"{topic}_tip": rule.tip() for topic, rule in RULE_SETS["scoring"].items()}
    predictions = predictions.withColumns(tips)
    prediction_columns = ["predicted_yield", "production", "zone_id"]
    documents = predictions.select(
        "request_id",
        struct(*INPUTS, *INTENSITY_COLUMNS).alias("inputs"),
        *prediction_columns,
        array(*tips).alias("tips"),
        RESPONSE_CURVES["rain_linear"].trace().alias("rainfall_sensitivity"),
    )
    OutputStore(spark, output_dir).json_lines("answers", documents)
    with_tip_titles = predictions.withColumns(
        {topic: col(topic)["title"] for topic in tips}
    )
    return with_tip_titles.select(
        "request_id",
        *_FARM_COLUMNS,
        *prediction_columns,
        "rain_tip",
        "fertilizer_per_ha",
        "nutrient_tip",
        "yield_tip",
    )


def sensitivity_curves(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute yield response curves for rainfall and fertilizer for every 'predict' request."""
    predictions = with_quote(
        farm_requests(spark, data_dir, "predict"),
        load_or_fit_serving_forest(spark, data_dir, store_dir),
        ANSWER_FLOOR,
        kept=["request_id", "annual_rainfall", "fertilizer"],
    )
    curve_structs = [
        struct(lit(name).alias("curve"), curve.trace().alias("points"))
        for name, curve in RESPONSE_CURVES.items()
    ]
    curves = predictions.select(
        "request_id", "predicted_yield", inline(array(*curve_structs))
    )
    return curves.selectExpr("*", "posexplode(points) AS (point_no, point)").selectExpr(
        "request_id",
        "curve",
        "point_no",
        "point.x",
        "point.factor",
        "predicted_yield AS base_yield",
        "point.projected_yield",
    )


def advisory_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Report input intensities, predicted yield, yield band and soil zone per 'advisory' request.

    Reports use the request timestamp, so reruns are deterministic. Writes ``reports`` as nested
    JSON, with recommended actions.
    """
    requests = farm_requests(spark, data_dir, "advisory")
    forest = load_or_fit_serving_forest(spark, data_dir, store_dir)
    epoch_seconds = unix_seconds("received_at")
    received_at_utc = timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    reports = with_band(
        materialize(with_quote(requests, forest, REPORT_FLOOR))
    ).withColumns(
        {
            "report_id": concat(lit("RPT-"), epoch_seconds),
            "generated_at": received_at_utc.cast("string"),
            "soil_zone": ADVISORY_RULE.zone(SOIL_ZONES),
            **_doses_per_hectare(),
        }
    )
    metadata_columns = ["request_id", "report_id", "generated_at"]
    prediction_columns = ["predicted_yield", *YIELD_BAND, "production"]
    documents = reports.withColumn(
        "recommended_actions", _recommended_actions()
    ).select(
        *metadata_columns,
        struct(*INPUTS, *INTENSITY_COLUMNS).alias("farm_parameters"),
        struct(*prediction_columns).alias("predictions"),
        struct("soil_zone", "recommended_actions").alias("advisory"),
    )
    OutputStore(spark, output_dir).json_lines("reports", documents)
    return reports.select(
        *metadata_columns,
        *_FARM_COLUMNS,
        *INTENSITY_COLUMNS,
        *prediction_columns,
        "soil_zone",
    )


def score_requests(
    requests: DataFrame, forest: Forest, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add predicted yield, production and ``zone_id`` to batch or streaming requests.

    Requests must already have their defaults filled in. If ``keep_columns`` is given, other input
    columns are dropped, except those needed to compute production and zone.
    """
    keep_columns = (
        None
        if keep_columns is None
        else [*keep_columns, "annual_rainfall", "fertilizer"]
    )
    return with_quote(requests, forest, ANSWER_FLOOR, keep_columns).withColumn(
        "zone_id", SCORING_RULE.zone(ZONE_IDS)
    )


def _doses_per_hectare() -> dict[str, Column]:
    return {
        f"{name}_per_ha": per_unit(col(name), col("area"))
        for name in ("fertilizer", "pesticide")
    }


def _recommended_actions() -> Column:
    return array(
        format_string(
            "Keep the soil's organic carbon over 0.75%% where %s is grown.", "crop"
        ),
        format_string(
            "Give half of the %.1f kg/ha of fertilizer at sowing and half later.",
            "fertilizer_per_ha",
        ),
        lit("While the crop flowers, check the moisture of the soil 30 cm down."),
    )
