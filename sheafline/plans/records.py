"""Shared views of the crop records, used as job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafline.columns import LEAKAGE_COLUMN, RECORD_ID, TARGET, VALUE_COLUMNS
from sheafline.operators.cleaning import drop_incomplete, missing_to_null
from sheafline.operators.quantiles import exact_quantile
from sheafline.operators.sampling import materialize_with_split
from sheafline.operators.scaling import fit_imputed_standard
from sheafline.sources.tables import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crop records exactly as they were loaded."""
    return read_table(spark, data_dir, "crop_records")


def tidy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, with strings stripped and missing values normalised to null."""
    return missing_to_null(raw_records(spark, data_dir), VALUE_COLUMNS).select(
        RECORD_ID, *VALUE_COLUMNS, LEAKAGE_COLUMN
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete records, with strings stripped and the target leakage column dropped."""
    return drop_incomplete(raw_records(spark, data_dir), VALUE_COLUMNS).select(
        RECORD_ID, *VALUE_COLUMNS
    )


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean records with an 80/20 train/test split, materialized for multi-pass fitting."""
    return materialize_with_split(clean_records(spark, data_dir), RECORD_ID)


def labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``split_records`` with the high-yield ``label``."""
    return with_label(split_records(spark, data_dir))[0]


def with_label(records: DataFrame) -> tuple[DataFrame, float | None]:
    """Add ``label``: 1 for a yield of at least the median, else 0. Also returns that median."""
    median = exact_quantile(records, TARGET, 0.5)
    return records.withColumn("label", (col(TARGET) >= median).cast("int")), median


def standardised_points(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return each record as an ``id`` and a ``point`` of median-imputed, standardised columns."""
    records = tidy_records(spark, data_dir)
    point = fit_imputed_standard(records, columns).point()
    return records.select(col(RECORD_ID).alias("id"), point.alias("point"))
