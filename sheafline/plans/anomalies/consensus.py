"""Consensus voting across four detectors; confirming an anomaly requires at least two votes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    nullif,
    struct,
    when,
)

from sheafline.columns import (
    CATEGORICAL_FEATURES,
    INTENSITY_COLUMNS,
    RECORD_ID,
    VALUE_COLUMNS,
)
from sheafline.functions.agronomy import identify_root_causes
from sheafline.functions.constants import constant_array
from sheafline.functions.numbers import percentage
from sheafline.operators.bounded import as_dicts, balanced, create_local_dataframe
from sheafline.operators.cleaning import missing_to_null
from sheafline.operators.groups import deviation_profile
from sheafline.operators.joins import Lookup
from sheafline.plans.anomalies.detectors import (
    DIAGNOSTIC_COLUMNS,
    Detectors,
    IsolationScreen,
    flag_top_scores,
    with_diagnostics,
)
from sheafline.plans.anomalies.screens import CAUSE_SEPARATOR, PROFILED_COLUMNS
from sheafline.plans.records import raw_records
from sheafline.session import run_concurrently
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import save_model

DETECTORS = ("iforest", "lof", "elliptic", "ocsvm")
MIN_CONSENSUS_VOTES = 2
EXAMPLE_COUNT = 10

# The category of a record with 0, 1, 2, and 3 or more votes, respectively.
CATEGORIES_BY_VOTES = {
    "normal": "Normal Farm Record",
    "low": "Low-Confidence Outlier",
    "moderate": "Moderate Anomaly",
    "high": "High-Confidence Anomaly",
}
UNEXPLAINED = "Multivariate Latent Discrepancy"

FLAGS = {detector: f"{detector}_flag" for detector in DETECTORS}


def anomaly_consensus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each record by detector votes and assign a root cause if two or more flag it.

    Writes the ``confirmed`` records as CSV by descending votes, saves the ``isolation_screen``,
    and writes ``summary.json`` with counts, feature means and ten confirmed records.
    """
    consensus_df, screen = run_detector_ensemble(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    confirmed_df = consensus_df.filter("is_confirmed").orderBy(desc("votes"), RECORD_ID)
    confirmed_df = missing_to_null(confirmed_df, CATEGORICAL_FEATURES).select(
        RECORD_ID,
        *VALUE_COLUMNS,
        "fertilizer_per_ha",
        "category",
        "votes",
        "root_cause",
    )
    summary, examples, *_ = run_concurrently(
        spark,
        lambda: _summarise(consensus_df),
        lambda: as_dicts(confirmed_df.limit(EXAMPLE_COUNT)),
        lambda: outputs.csv("confirmed", confirmed_df),
        lambda: save_model(spark, screen, outputs.path("isolation_screen")),
    )
    outputs.report("summary", {**summary, "examples": examples})
    return consensus_df.select(
        RECORD_ID, *FLAGS.values(), "votes", "category", "is_confirmed", "root_cause"
    )


def anomaly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise counts per detector and category, and compare confirmed anomalies with the rest.

    Writes the same metrics to ``summary.json`` as a nested document.
    """
    summary = _summarise(run_detector_ensemble(spark, data_dir, PROFILED_COLUMNS)[0])
    OutputStore(spark, output_dir).report("summary", summary)
    counts = {
        **summary["flags"],
        **summary["grades"],
        "confirmed": summary["confirmed"]["count"],
    }
    profiles = [
        [by_feature[name] for name in PROFILED_COLUMNS]
        for by_feature in summary["means"].values()
    ]
    return create_local_dataframe(
        spark,
        [
            (
                summary["total_evaluated"],
                *counts.values(),
                summary["confirmed"]["pct"],
                *profiles,
            )
        ],
        f"total_evaluated bigint, {', '.join(f'{name}_count bigint' for name in counts)}, "
        "confirmed_pct double, normal_means array<double>, confirmed_means array<double>, "
        "deviation_pct array<double>",
    )


def run_detector_ensemble(
    spark: SparkSession,
    data_dir: str,
    kept: Sequence[str] = (RECORD_ID, *VALUE_COLUMNS, *INTENSITY_COLUMNS),
) -> tuple[DataFrame, IsolationScreen]:
    """Run all four detectors and return per-record results and the fitted ``IsolationScreen``.

    The results contain the ``kept`` columns, detector flags and consensus columns. Categorical
    values are left as loaded, and non-finite numbers become null. ``root_cause`` is included only
    if ``kept`` contains all diagnostic features.
    """
    raw_df = raw_records(spark, data_dir)
    detectors = Detectors(raw_df)
    with detectors.blocks() as blocks:
        forest, lof_lookup, elliptic_score, ocsvm_score = run_concurrently(
            spark,
            detectors.isolation_forest,
            lambda: _local_outliers(detectors),
            lambda: detectors.robust_distance(blocks),
            lambda: detectors.boundary_distance(blocks),
        )
    # Three detectors score rows with column expressions; only the LOF flags need a join.
    features_df = balanced(
        raw_df.select(RECORD_ID, *VALUE_COLUMNS), RECORD_ID, detectors.count
    )
    features_df = lof_lookup.join(
        with_diagnostics(features_df), [RECORD_ID], RECORD_ID, "left"
    )
    features_df = features_df.fillna({FLAGS["lof"]: False}).withColumn(
        "point", detectors.scaler.point()
    )
    score_exprs = {
        "iforest": forest.score("point"),
        "elliptic": elliptic_score,
        "ocsvm": ocsvm_score,
    }
    scored_df = features_df.withColumns(score_exprs).select(
        *kept, FLAGS["lof"], *score_exprs
    )
    flagged_df, thresholds = flag_top_scores(
        scored_df, {name: FLAGS[name] for name in score_exprs}
    )
    screen = IsolationScreen(detectors.scaler, forest, thresholds["iforest"])
    return _with_verdict(flagged_df.drop(*DETECTORS)), screen


def _local_outliers(detectors: Detectors) -> Lookup:
    """Build a lookup of the small subset of records flagged by local outlier factor (LOF)."""
    lof_df, _ = flag_top_scores(
        detectors.outlier_factors(), {"outlier_factor": FLAGS["lof"]}
    )
    outlier_ids = Lookup.measured(lof_df.filter(FLAGS["lof"]).select(RECORD_ID))
    return outlier_ids.select(RECORD_ID, f"true AS {FLAGS['lof']}")


def _with_verdict(flagged_df: DataFrame) -> DataFrame:
    votes = sum(col(flag).cast("int") for flag in FLAGS.values())
    categories = constant_array(CATEGORIES_BY_VOTES.values(), "string")
    causes = nullif(array_join(identify_root_causes(), CAUSE_SEPARATOR), lit(""))
    consensus_exprs = {
        "votes": votes,
        "category": categories[least(votes, lit(len(CATEGORIES_BY_VOTES) - 1))],
        "is_confirmed": votes >= MIN_CONSENSUS_VOTES,
    }
    if set(DIAGNOSTIC_COLUMNS) <= set(flagged_df.columns):
        root_cause = coalesce(causes, lit(UNEXPLAINED))
        consensus_exprs["root_cause"] = when(votes >= MIN_CONSENSUS_VOTES, root_cause)
    return flagged_df.withColumns(consensus_exprs)


def _summarise(consensus_df: DataFrame) -> dict:
    category = col("category")
    is_confirmed = col("is_confirmed")
    flag_counts = [count_if(flag).alias(detector) for detector, flag in FLAGS.items()]
    category_counts = [
        count_if(category == label).alias(key)
        for key, label in CATEGORIES_BY_VOTES.items()
    ]
    confirmed_count = count_if(is_confirmed)
    total = count("*")
    confirmed_pct = percentage(confirmed_count, total).alias("pct")
    counts_df = consensus_df.agg(
        total.alias("total_evaluated"),
        struct(*flag_counts).alias("flags"),
        struct(*category_counts).alias("grades"),
        struct(confirmed_count.alias("count"), confirmed_pct).alias("confirmed"),
    )
    profile = as_dicts(deviation_profile(consensus_df, is_confirmed, PROFILED_COLUMNS))
    means = {
        "normal": {row["feature"]: row["normal_mean"] for row in profile},
        "confirmed": {row["feature"]: row["flagged_mean"] for row in profile},
        "deviation_pct": {row["feature"]: row["deviation_pct"] for row in profile},
    }
    return {**counts_df.first().asDict(recursive=True), "means": means}
