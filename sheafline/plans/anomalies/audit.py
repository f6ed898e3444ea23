"""Audit reports for reviewing the detector ensemble's results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from sheafline.columns import NUMERIC_COLUMNS, RECORD_ID
from sheafline.functions.numbers import percentage
from sheafline.models.pca import pca_projection_columns
from sheafline.operators.bounded import as_dicts, create_local_dataframe
from sheafline.operators.ordering import with_row_number
from sheafline.plans.anomalies.consensus import FLAGS, run_detector_ensemble
from sheafline.plans.anomalies.detectors import DIAGNOSTIC_COLUMNS
from sheafline.plans.records import raw_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

MAX_LISTED_RECORDS = 100

_RATES_SCHEMA = (
    "detector string, total_evaluated bigint, flagged_count bigint, flagged_pct double, "
    "shared_counts array<bigint>"
)


def flagged_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List confirmed anomalies by descending votes, with their values, category and likely cause.

    Writes all of them to the ``flagged`` CSV, and the total and first 100 to ``first_flagged.json``.
    """
    columns = [
        RECORD_ID,
        "crop",
        "state",
        "season",
        *NUMERIC_COLUMNS,
        "fertilizer_per_ha",
    ]
    confirmed_df = run_detector_ensemble(spark, data_dir)[0].filter("is_confirmed")
    confirmed_df = confirmed_df.select(*columns, "category", "votes", "root_cause")
    total = confirmed_df.count()
    ranked_df = with_row_number(
        confirmed_df, [desc("votes"), RECORD_ID], "place", start=1
    ).select(
        RECORD_ID,
        "place",
        *confirmed_df.columns[1:],
        expr(f"{total}L AS total_flagged"),
    )
    ranked_df = materialize(ranked_df.orderBy("place"))
    outputs = OutputStore(spark, output_dir)
    top_records = as_dicts(ranked_df.orderBy("place").limit(MAX_LISTED_RECORDS))
    outputs.csv("flagged", ranked_df)
    outputs.report("first_flagged", {"total_flagged": total, "records": top_records})
    return ranked_df


def detector_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flag rate and overlap counts for each detector and for the consensus."""
    if raw_records(spark, data_dir).isEmpty():
        return create_local_dataframe(spark, [], _RATES_SCHEMA)
    rate_exprs = (
        struct(
            lit(detector),
            count("*"),
            count_if(flag),
            percentage(count_if(flag), count("*")),
            array(
                *(
                    count_if(col(flag) & col(other_flag))
                    for other_flag in FLAGS.values()
                )
            ),
        ).cast(f"struct<{_RATES_SCHEMA}>")
        for detector, flag in (FLAGS | {"consensus": "is_confirmed"}).items()
    )
    consensus_df, _ = run_detector_ensemble(spark, data_dir, kept=())
    return consensus_df.agg(array(*rate_exprs).alias("rates")).select(inline("rates"))


def anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's consensus result and a 2D PCA projection of its seven features."""
    consensus_df, screen = run_detector_ensemble(
        spark, data_dir, [RECORD_ID, *DIAGNOSTIC_COLUMNS]
    )
    coordinates = pca_projection_columns(consensus_df, screen.scaler)
    return consensus_df.select(RECORD_ID, *coordinates, "category", "is_confirmed")
