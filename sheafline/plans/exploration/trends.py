"""Year-over-year harvest trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from sheafline.columns import LEAKAGE_COLUMN, TARGET, VALUE_COLUMNS
from sheafline.operators.cleaning import drop_incomplete
from sheafline.plans.records import raw_records


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly area, production, yield, rainfall and fertilizer: overall, by state and by crop."""
    sum_columns = ("area", LEAKAGE_COLUMN, TARGET, "annual_rainfall", "fertilizer")
    records = drop_incomplete(raw_records(spark, data_dir), VALUE_COLUMNS)
    # Pre-aggregate by crop, state and year so that stack() triples only the sums, not every record.
    partial_sums = records.groupBy("crop", "state", "crop_year").agg(
        count("*").alias("records"),
        *(F.sum(col(name).cast("double")).alias(name) for name in sum_columns),
    )
    stack_expr = (
        "stack(3, 'all', '', 'state', state, 'crop', crop) AS (dimension, label)"
    )
    yearly_groups = partial_sums.selectExpr("*", stack_expr).groupBy(
        "dimension", "label", "crop_year"
    )
    trends = yearly_groups.agg(
        F.sum("records").alias("record_count"),
        F.sum("area").alias("total_area"),
        F.sum(LEAKAGE_COLUMN).alias("total_production"),
        (F.sum(TARGET) / F.sum("records")).alias("mean_yield"),
        (F.sum("annual_rainfall") / F.sum("records")).alias("mean_rainfall"),
        try_divide(F.sum("fertilizer"), F.sum("area")).alias("fertilizer_per_ha"),
    )
    year_window = Window.partitionBy("dimension", "label").orderBy(
        col("crop_year").cast("bigint")
    )
    previous_year_window = year_window.rangeBetween(-1, -1)
    return trends.withColumn(
        "previous_yield", F.max("mean_yield").over(previous_year_window)
    )
