"""Distributions of the measures in the clean records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheafline.columns import MEASURES, NUMERIC_COLUMNS, TARGET, VALUE_COLUMNS
from sheafline.operators.bounded import as_dicts
from sheafline.operators.distributions import (
    binned_rate,
    box_plot_stats,
    fence_report,
    grouped_box_plot_stats,
    histograms,
    kernel_densities,
)
from sheafline.operators.groups import means_by_label
from sheafline.operators.ordering import first_rows, with_row_number
from sheafline.operators.profiling import correlations
from sheafline.plans.records import clean_records, tidy_records, with_label
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
RAINFALL_BINS = 15
TOP_CROPS = 10


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measure's outliers: records more than 1.5 IQR below Q1 or above Q3."""
    return fence_report(clean_records(spark, data_dir), MEASURES)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each measure, with counts and densities."""
    return histograms(clean_records(spark, data_dir), MEASURES, HISTOGRAM_BINS)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each measure."""
    return kernel_densities(clean_records(spark, data_dir), MEASURES, CURVE_POINTS)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per measure (with an empty season) and for yield per season."""
    records = clean_records(spark, data_dir)
    overall, seasonal = run_concurrently(
        spark,
        lambda: box_plot_stats(records, MEASURES),
        lambda: grouped_box_plot_stats(records, "season", TARGET),
    )
    seasonal = seasonal.select(lit(TARGET).alias("feature"), "*")
    return seasonal.unionByName(overall.withColumn("season", lit("")))


def high_yield_rate_by_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of records with at least the median yield in each rainfall bin."""
    labelled, _ = with_label(tidy_records(spark, data_dir).dropna(subset=[TARGET]))
    return rate_by_rainfall(labelled)


def rate_by_rainfall(labelled: DataFrame) -> DataFrame:
    """Return the ``high_rate`` of labelled records in each non-empty rainfall bin."""
    rainfall_records = labelled.dropna(subset=["annual_rainfall"])
    rates = binned_rate(rainfall_records, "annual_rainfall", "label", RAINFALL_BINS)
    return rates.withColumnRenamed("rate", "high_rate")


def explore_crop_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the seasons and the top ten crops by mean yield, and write the chart data.

    Writes ``histograms``, ``densities``, ``boxes`` and ``correlations`` as CSV, and
    ``summary.json``.
    """
    records = clean_records(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    ranking, total, *_ = run_concurrently(
        spark,
        lambda: _rank_by_yield(records),
        records.count,
        lambda: outputs.csv(
            "histograms", histograms(records, MEASURES, HISTOGRAM_BINS)
        ),
        lambda: outputs.csv(
            "densities", kernel_densities(records, MEASURES, CURVE_POINTS)
        ),
        lambda: outputs.csv("boxes", box_plot_stats(records, MEASURES)),
        lambda: outputs.csv("correlations", correlations(records, NUMERIC_COLUMNS)),
    )
    top_crops = (
        ranking.filter("section = 'top_crop'")
        .orderBy("place")
        .selectExpr("label AS crop", "mean_yield")
    )
    outputs.report(
        "summary",
        {
            "total_records": total,
            "columns": VALUE_COLUMNS,
            "measures": MEASURES,
            "top_crops": as_dicts(top_crops),
        },
    )
    return ranking.withColumn("total_records", lit(total).cast("bigint"))


def _rank_by_yield(records: DataFrame) -> DataFrame:
    means = materialize(means_by_label(records, ["season", "crop"], TARGET))
    means = means.withColumn("shortfall", -col("mean"))
    sort_keys = ["shortfall", "label"]
    seasons = with_row_number(
        means.filter("dimension = 'season'"), sort_keys, "place", start=1
    )
    crops = first_rows(means.filter("dimension = 'crop'"), sort_keys, TOP_CROPS)
    return seasons.union(crops).selectExpr(
        "if(dimension = 'crop', 'top_crop', dimension) AS section",
        "int(place) AS place",
        "label",
        "mean AS mean_yield",
    )
