"""Anomaly checks that need no model: agronomic rules and IQR outlier bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from sheafline.columns import INTENSITY_COLUMNS, MEASURES, RECORD_ID, TARGET
from sheafline.functions.agronomy import compute_input_intensities, identify_root_causes
from sheafline.operators.distributions import is_iqr_outlier
from sheafline.operators.groups import deviation_profile
from sheafline.plans.records import clean_records, tidy_records

CAUSE_SEPARATOR = " & "

# Features used to compare flagged and unflagged records.
PROFILED_COLUMNS = ("area", "annual_rainfall", *INTENSITY_COLUMNS, TARGET)


def root_cause_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root causes for each record that violates a dosage, weather or yield rule."""
    causes_df = (
        tidy_records(spark, data_dir)
        .withColumns(compute_input_intensities())
        .withColumn("causes", identify_root_causes())
    )
    return causes_df.filter(array_size("causes") > 0).select(
        RECORD_ID,
        array_join("causes", CAUSE_SEPARATOR).alias("root_cause"),
        array_size("causes").alias("reason_count"),
    )


def outlier_deviation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means of clean records that are IQR outliers on any measure with the rest."""
    clean_df = clean_records(spark, data_dir)
    flagged_df = clean_df.withColumns(
        {
            "is_flagged": is_iqr_outlier(clean_df, MEASURES),
            **compute_input_intensities(),
        }
    )
    return deviation_profile(flagged_df, col("is_flagged"), PROFILED_COLUMNS)
