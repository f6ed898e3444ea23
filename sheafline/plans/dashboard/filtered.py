"""Dashboard metrics and exports, computed for all saved filters at once."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, lit

from sheafline.columns import CATEGORICAL_FEATURES, RECORD_ID, TARGET, VALUE_COLUMNS
from sheafline.functions.numbers import percentage
from sheafline.functions.text import is_valid_pattern
from sheafline.operators.bounded import collect_bounded
from sheafline.operators.cleaning import missing_count
from sheafline.operators.distributions import grouped_histograms
from sheafline.operators.groups import MAX_CONDITIONS, means_by_label, tag_matches
from sheafline.operators.ordering import top_per_group
from sheafline.operators.sampling import exact_group_samples
from sheafline.plans.records import tidy_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.tables import read_table

TOP_GROUPS = 10
YIELD_BINS = 40
SCATTER_POINTS = 1_500

_WILDCARD_VALUES = (None, "All")
_IGNORE_CASE = "(?iU)"


def filtered_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary and data quality metrics for every filter, even one with no matches."""
    records = tidy_records(spark, data_dir)
    records = records.withColumn("gaps", missing_count(records, VALUE_COLUMNS))
    filtered = _apply_filters(records, _load_filters(spark, data_dir))
    metrics = filtered.groupBy("filter_id").agg(
        count("*").alias("record_count"),
        avg(TARGET).alias("mean_yield"),
        avg("annual_rainfall").alias("mean_rainfall"),
        F.sum("area").alias("total_area"),
        (100 - 100 * avg("gaps") / len(VALUE_COLUMNS)).alias("completeness_pct"),
    )
    filter_ids = read_table(spark, data_dir, "dashboard_filters").select("filter_id")
    # Safe to broadcast: there is at most one row per filter, and the filter count is bounded.
    return filter_ids.join(broadcast(metrics), "filter_id", "left").fillna(
        {"record_count": 0}
    )


def filtered_season_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each filter's record count and cultivated area by season."""
    records = tidy_records(spark, data_dir).dropna(subset=["season", "area"])
    filtered = _apply_filters(records, _load_filters(spark, data_dir))
    season_totals = filtered.groupBy("filter_id", "season").agg(
        count("*").alias("record_count"), F.sum("area").alias("total_area")
    )

    def percent_of_total(column: str) -> Column:
        return percentage(
            col(column), F.sum(column).over(Window.partitionBy("filter_id"))
        )

    return season_totals.withColumns(
        {
            "record_pct": percent_of_total("record_count"),
            "area_pct": percent_of_total("total_area"),
        }
    )


def filtered_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten crops and top ten states by mean yield for each filter."""
    records = tidy_records(spark, data_dir).dropna(subset=[TARGET])
    filtered = _apply_filters(records, _load_filters(spark, data_dir))
    means = means_by_label(filtered, ["crop", "state"], TARGET, within=["filter_id"])
    top_groups = top_per_group(
        means, ["filter_id", "dimension"], [desc("mean"), "label"], TOP_GROUPS
    )
    return top_groups.selectExpr(
        "filter_id", "dimension", "place", "label", "mean AS mean_yield", "record_count"
    )


def filtered_yield_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin yield histogram for each filter, over that filter's own yield range."""
    records = tidy_records(spark, data_dir).dropna(subset=[TARGET])
    filtered = _apply_filters(records, _load_filters(spark, data_dir))
    return grouped_histograms(filtered, "filter_id", TARGET, YIELD_BINS)


def filtered_scatter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 1,500 records per filter for the rainfall vs. yield scatter plot.

    All filters share one sampling order, so narrowing a filter keeps the points that still match.
    """
    records = tidy_records(spark, data_dir).dropna(subset=["annual_rainfall", TARGET])
    filtered = _apply_filters(records, _load_filters(spark, data_dir))
    return exact_group_samples(filtered, "filter_id", RECORD_ID, SCATTER_POINTS).select(
        "filter_id",
        "place",
        RECORD_ID,
        *CATEGORICAL_FEATURES,
        "annual_rainfall",
        TARGET,
    )


def export_filtered_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the records that pass each filter and whose crop or state matches its search text.

    Writes ``records`` as CSV, partitioned by filter, and lists the filters that were skipped for
    an invalid pattern in ``rejected_filters.json``.
    """
    conditions, rejected = {}, []
    for spec in _load_filters(spark, data_dir):
        pattern = _IGNORE_CASE + (spec.search_text or "")
        if not spec.search_text:
            conditions[spec.filter_id] = _filter_condition(spec)
        elif is_valid_pattern(spark, spec.search_text):
            matches_pattern = col("crop").rlike(pattern) | col("state").rlike(pattern)
            conditions[spec.filter_id] = _filter_condition(spec) & matches_pattern
        else:
            rejected.append(
                {"filter_id": spec.filter_id, "search_text": spec.search_text}
            )
    matches = tag_matches(tidy_records(spark, data_dir), conditions, "filter_id")
    export = matches.select("filter_id", RECORD_ID, *VALUE_COLUMNS)
    outputs = OutputStore(spark, output_dir)
    outputs.csv("records", export, partition_by=["filter_id"])
    outputs.report("rejected_filters", {"invalid_patterns": rejected})
    return export


def _load_filters(spark: SparkSession, data_dir: str) -> list[Row]:
    return collect_bounded(
        read_table(spark, data_dir, "dashboard_filters"), MAX_CONDITIONS, "filters"
    )


def _apply_filters(records: DataFrame, specs: list[Row]) -> DataFrame:
    return tag_matches(
        records, {s.filter_id: _filter_condition(s) for s in specs}, "filter_id"
    )


def _filter_condition(spec: Row) -> Column:
    """Build the predicate for a saved filter. A null in a filtered column never matches."""
    predicates = [
        col(name) == spec[name]
        for name in CATEGORICAL_FEATURES
        if spec[name] not in _WILDCARD_VALUES
    ]
    for column, compare, bound in (
        ("area", operator.ge, spec.min_area),
        ("area", operator.le, spec.max_area),
        ("annual_rainfall", operator.ge, spec.min_rainfall),
        ("annual_rainfall", operator.le, spec.max_rainfall),
    ):
        if bound is not None:
            predicates.append(compare(col(column), bound))
    return reduce(operator.and_, predicates, lit(True))
