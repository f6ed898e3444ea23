"""Candidate generation and ranking for crop recommendations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lower, size, when

from sheafline.columns import RECORD_ID
from sheafline.functions.constants import constant_array
from sheafline.functions.numbers import per_unit
from sheafline.functions.text import strip
from sheafline.operators.bounded import repartition_across_cores
from sheafline.operators.cleaning import drop_incomplete
from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import ordered_list, top_per_group
from sheafline.plans.records import raw_records
from sheafline.plans.serving.scenarios import (
    INPUTS,
    REPORT_FLOOR,
    farm_requests,
    with_quote,
)
from sheafline.plans.training.trees import load_or_fit_serving_forest
from sheafline.session import run_concurrently
from sheafline.sources.storage import materialize, scratch_table

RECOMMENDED_CROPS = 8

# Number of earliest recorded crops used as candidates when a request's state is unknown.
FALLBACK_CROPS = 15

# Default candidates when there is no historical data.
STAPLE_CROPS = (
    "Rice",
    "Wheat",
    "Maize",
    "Cotton(lint)",
    "Sugarcane",
    "Bajra",
    "Groundnut",
    "Pulses",
)

# Minimum fraction of the best candidate's water efficiency for a crop to count as water-resilient.
RESILIENCE_THRESHOLD = 0.85


def eligible_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crops recorded for each 'recommend' request's state and season.

    Falls back to the state's crops, then the earliest recorded crops, then ``STAPLE_CROPS``;
    ``match_level`` indicates which was used. Crops are ordered by first occurrence.
    """
    return _with_candidates(spark, data_dir).select(
        "request_id", "match_level", "crops"
    )


def recommend_crops(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each 'recommend' request's top eight eligible crops by predicted yield, with badges."""
    requests, forest = run_concurrently(
        spark,
        lambda: _with_candidates(spark, data_dir),
        lambda: load_or_fit_serving_forest(spark, data_dir, store_dir),
    )
    candidates = (
        repartition_across_cores(requests, "request_id")
        .withColumn("candidates", size("crops"))
        .drop("crop")
        .selectExpr("*", "posexplode(crops) AS (position, crop)")
        .select("request_id", "candidates", "position", *INPUTS)
    )
    scored = with_quote(candidates, forest, REPORT_FLOOR)
    sort_keys = [desc("predicted_yield"), "position"]
    top_crops = top_per_group(scored, ["request_id"], sort_keys, RECOMMENDED_CROPS)
    # Rainfall is constant within a request, so its most water-efficient crop is in top_crops.
    efficiency = F.round(
        per_unit(col("predicted_yield") * 1000, col("annual_rainfall")), 2
    )
    max_efficiency = F.max(efficiency).over(Window.partitionBy("request_id"))
    badge = (
        when(col("place") == 1, "Highest Yielding")
        .when(efficiency >= RESILIENCE_THRESHOLD * max_efficiency, "Water-Resilient")
        .when(col("place") <= 3, "Highly Recommended")
        .otherwise("Viable Option")
    )
    return top_crops.select(
        "request_id",
        "place",
        "crop",
        "predicted_yield",
        "production",
        efficiency.alias("water_efficiency"),
        badge.alias("badge"),
        "candidates",
    )


def _with_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 'recommend' requests with inputs filled in, plus ``match_level`` and ``crops``."""
    join_keys = {
        "state_key": lower(strip("state")),
        "season_key": lower(strip("season")),
    }
    first_id = F.min(RECORD_ID).alias(RECORD_ID)
    # Deduplicate on the raw labels first, so that fewer strings need normalising.
    distinct_labels = materialize(
        raw_records(spark, data_dir).groupBy("crop", "state", "season").agg(first_id)
    )
    history = drop_incomplete(distinct_labels, ["crop"]).withColumns(join_keys)

    def build_crop_lists(alias: str, *group_keys: str) -> DataFrame:
        first_occurrences = history.groupBy(*group_keys, "crop").agg(first_id)
        return first_occurrences.groupBy(*group_keys).agg(
            ordered_list("crop", RECORD_ID).alias(alias)
        )

    earliest_crops = (
        history.groupBy("crop").agg(first_id).orderBy(RECORD_ID).take(FALLBACK_CROPS)
    )
    fallback = constant_array(
        [row.crop for row in earliest_crops] or STAPLE_CROPS, "string"
    )
    match_level = (
        when(col("in_season").isNotNull(), "state_season")
        .when(col("in_state").isNotNull(), "state")
        .otherwise("any" if earliest_crops else "default")
    )
    requests = scratch_table(
        farm_requests(spark, data_dir, "recommend").withColumns(join_keys)
    )
    candidates = (
        requests.select(*join_keys)
        .distinct()
        .join(build_crop_lists("in_season", *join_keys), list(join_keys), "left")
        .join(build_crop_lists("in_state", "state_key"), "state_key", "left")
        .select(
            *join_keys,
            match_level.alias("match_level"),
            coalesce("in_season", "in_state", fallback).alias("crops"),
        )
    )
    return Lookup.measured(candidates).join(
        requests, list(join_keys), spread_by="request_id"
    )
