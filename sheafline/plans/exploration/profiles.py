"""Profiling of the raw table: previews, counts, column profiles and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, nanvl

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    LEAKAGE_COLUMN,
    MEASURES,
    NUMERIC_COLUMNS,
    RECORD_ID,
    VALUE_COLUMNS,
)
from sheafline.operators.cleaning import missing_to_null
from sheafline.operators.ordering import first_rows, top_per_group, with_row_number
from sheafline.operators.profiling import (
    correlations,
    describe,
    duplicate_counts,
    estimated_distinct_counts,
    estimated_quantiles,
)
from sheafline.plans.records import raw_records, tidy_records
from sheafline.sources.storage import materialize

PREVIEW_ROWS = 5
TOP_NAMES = 10


def first_and_last_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last five records in load order, leaving strings as stored."""
    records = missing_to_null(raw_records(spark, data_dir), NUMERIC_COLUMNS)

    def preview(side: str, df: DataFrame) -> DataFrame:
        numbered = first_rows(df, [RECORD_ID], PREVIEW_ROWS)
        return numbered.select(
            lit(side).alias("side"), "place", RECORD_ID, *VALUE_COLUMNS, LEAKAGE_COLUMN
        )

    latest = records.orderBy(desc(RECORD_ID)).limit(PREVIEW_ROWS)
    return preview("head", records).union(preview("tail", latest))


def profile_crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column: its type, its missing values and, if numeric, summary statistics."""
    return describe(tidy_records(spark, data_dir), (*VALUE_COLUMNS, LEAKAGE_COLUMN))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records whose raw values exactly duplicate those of an earlier record."""
    raw_values = raw_records(spark, data_dir).select(*VALUE_COLUMNS, LEAKAGE_COLUMN)
    return duplicate_counts(
        raw_values.withColumns({name: nanvl(name, lit(None)) for name in MEASURES})
    )


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most frequent crops and states, and all seasons, using their raw labels.

    Whitespace is not stripped, so inconsistent labels remain visible.
    """
    labels = raw_records(spark, data_dir).unpivot(
        [], list(CATEGORICAL_FEATURES), "column_name", "label"
    )
    counts = materialize(
        labels.groupBy("column_name", "label").agg(count("*").alias("record_count"))
    )
    non_null_counts = counts.dropna().withColumn("rarity", -col("record_count"))
    sort_keys = ["rarity", "label"]
    is_season = col("column_name") == "season"
    ranked = top_per_group(
        non_null_counts.filter(~is_season), ["column_name"], sort_keys, TOP_NAMES
    ).union(
        with_row_number(non_null_counts.filter(is_season), sort_keys, "place", start=1)
    )
    # One row per categorical column.
    column_stats = counts.groupBy("column_name").agg(
        count("label").alias("distinct_values"),
        F.sum("record_count").alias("total_records"),
    )
    return ranked.join(broadcast(column_stats), "column_name").selectExpr(
        "column_name",
        "int(place) AS place",
        "label",
        "record_count",
        "distinct_values",
        "total_records",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of numeric columns, using pairwise-complete records."""
    return correlations(tidy_records(spark, data_dir), NUMERIC_COLUMNS)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's quartiles and 98th percentile in one pass, within 0.1% rank error."""
    return estimated_quantiles(
        tidy_records(spark, data_dir), MEASURES, (25, 50, 75, 98), 0.001
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column without shuffling the values."""
    return estimated_distinct_counts(
        tidy_records(spark, data_dir), (*VALUE_COLUMNS, LEAKAGE_COLUMN)
    )
