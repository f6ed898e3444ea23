"""Streaming jobs that process crop records and requests as their files arrive.

None of them uses a watermark: records can arrive years late and must still be processed. Rerun a
job with the same ``output_dir`` to resume it. Scoring jobs pin a copy of their initial model next
to the checkpoint, so neither new records nor retraining changes their predictions mid-stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from sheafline.columns import RECORD_ID, TARGET, VALUE_COLUMNS
from sheafline.models.trees.forest import Forest
from sheafline.operators.cleaning import drop_incomplete, dropped_row_counts
from sheafline.operators.retries import without_retries
from sheafline.plans.anomalies.detectors import IsolationScreen, load_or_fit_screen
from sheafline.plans.serving.scenarios import with_defaults
from sheafline.plans.serving.what_if import score_requests
from sheafline.plans.training.trees import load_or_fit_serving_forest
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import load_or_fit
from sheafline.sources.tables import stream_table
from sheafline.streaming.sinks import append_stream, append_batches, upsert_stream


def stream_clean_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming records and append them to ``clean_records``.

    Writes the cumulative counts of rows read and dropped across all runs to ``cleaning.json``.
    """
    source_df = stream_table(spark, data_dir, "crop_records")
    outputs = OutputStore(spark, output_dir)
    observed_df = source_df.observe(
        "cleaning", *dropped_row_counts(source_df, VALUE_COLUMNS)
    )
    clean_df = drop_incomplete(observed_df, VALUE_COLUMNS).select(
        RECORD_ID, *VALUE_COLUMNS, "reported_at"
    )
    table, counts = append_stream(clean_df, outputs, "clean_records")
    outputs.report("cleaning", {"rows_read": 0, "rows_dropped": 0} | counts)
    return table


def stream_yield_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming records by crop, state and season, and upsert into ``totals``."""
    keys = ("crop", "state", "season")
    clean_df = drop_incomplete(
        stream_table(spark, data_dir, "crop_records"), VALUE_COLUMNS
    )
    totals_df = clean_df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        F.sum("area").alias("total_area"),
        avg(TARGET).alias("mean_yield"),
        avg("annual_rainfall").alias("mean_rainfall"),
    )
    return upsert_stream(totals_df, keys, OutputStore(spark, output_dir), "totals")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and score incoming 'predict' requests, and append the results to ``answers``.

    A retry can arrive at any time, so every processed request ID stays in the state store. Use the
    RocksDB state store, as ``build_session`` does, to keep those IDs off-heap.
    """
    source_df = stream_table(spark, data_dir, "farm_requests").filter(
        col("kind") == "predict"
    )
    requests_df = with_defaults(without_retries(source_df, "request_id"))
    outputs = OutputStore(spark, output_dir)
    model_path = outputs.path("checkpoints/answers_model")
    forest = load_or_fit(
        spark,
        Forest,
        model_path,
        lambda: load_or_fit_serving_forest(spark, data_dir, store_dir),
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        columns = ["request_id", "received_at", "crop", "area"]
        return score_requests(batch_df, forest, columns).select(
            *columns, "predicted_yield", "production", "zone_id"
        )

    return append_batches(requests_df, score_batch, outputs, "answers")


def stream_anomaly_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score incoming records with the saved isolation forest and append to ``scores``."""
    source_df = stream_table(spark, data_dir, "crop_records")
    repartitioned_df = source_df.repartition(
        spark.sparkContext.defaultParallelism, RECORD_ID
    )
    outputs = OutputStore(spark, output_dir)
    detector = load_or_fit(
        spark,
        IsolationScreen,
        outputs.path("checkpoints/scores_model"),
        lambda: load_or_fit_screen(spark, data_dir, store_dir),
    )
    return append_stream(detector.screen(repartitioned_df), outputs, "scores")[0]
