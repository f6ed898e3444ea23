"""Ingestion of source files and raw records into the clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sheafline.columns import CATEGORICAL_FEATURES, MEASURES, VALUE_COLUMNS
from sheafline.functions.text import parse_decimal
from sheafline.operators.cleaning import drop_incomplete, dropped_row_counts
from sheafline.operators.distributions import fence_report
from sheafline.plans.records import clean_records, raw_records
from sheafline.session import run_concurrently
from sheafline.sources.csv_deliveries import parse_fields_by_header, read_lines
from sheafline.sources.outputs import OutputStore, open_store
from sheafline.sources.storage import is_committed, materialize
from sheafline.sources.tables import read_table

# Maps each column to its header name in the source CSV files.
CSV_NAMES = {
    "crop": "Crop",
    "crop_year": "Crop_Year",
    "season": "Season",
    "state": "State",
    "area": "Area",
    "annual_rainfall": "Annual_Rainfall",
    "fertilizer": "Fertilizer",
    "pesticide": "Pesticide",
    "crop_yield": "Yield",
}


def ingest_crop_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the stored lines of the source CSV files into clean records.

    A line is kept if it matches its file's header and has three categorical values and six valid
    numbers. Writes ``clean_records`` and ``outlier_report`` as CSV, and counts of dropped lines to
    ``ingest.json``.
    """
    return _ingest(
        read_table(spark, data_dir, "crop_csv_lines"), OutputStore(spark, output_dir)
    )


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same ingestion as ``ingest_crop_csv`` directly on a directory of CSV files."""
    return _ingest(read_lines(spark, data_dir), OutputStore(spark, output_dir))


def load_cleaned_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load the clean table, building it if it is missing or uncommitted, or ``rebuild`` is set.

    A build reports its dropped row count in ``cleaning.json``, next to the table.
    """
    store = open_store(spark, data_dir, store_dir)
    clean_df = clean_records(spark, data_dir)
    if not rebuild and is_committed(spark, store.path("clean_records")):
        return spark.read.schema(clean_df.schema).parquet(store.path("clean_records"))
    stored_df = store.table("clean_records", clean_df)
    # Both counts come from Parquet footers.
    raw_count = raw_records(spark, data_dir).count()
    store.report(
        "cleaning",
        {"rows_read": raw_count, "rows_dropped": raw_count - stored_df.count()},
    )
    return stored_df


def _ingest(lines: DataFrame, outputs: OutputStore) -> DataFrame:
    fields = parse_fields_by_header(lines, list(CSV_NAMES.values())).toDF(*CSV_NAMES)
    numeric_exprs = {
        name: parse_decimal(col(name))
        for name in VALUE_COLUMNS
        if name not in CATEGORICAL_FEATURES
    }
    integer_year = when(col("crop_year") % 1 == 0, col("crop_year").try_cast("int"))
    parsed_df = materialize(
        fields.withColumns(numeric_exprs).withColumn("crop_year", integer_year)
    )
    clean_df = drop_incomplete(parsed_df, VALUE_COLUMNS)
    counts = parsed_df.agg(*dropped_row_counts(parsed_df, VALUE_COLUMNS))
    run_concurrently(
        lines.sparkSession,
        lambda: outputs.csv("clean_records", clean_df),
        lambda: outputs.csv("outlier_report", fence_report(clean_df, MEASURES)),
        lambda: outputs.report("ingest", counts.first().asDict()),
    )
    return clean_df
