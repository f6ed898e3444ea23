"""Hierarchical clustering of records and of state-season profiles."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, explode, lit, sequence, struct

from sheafline.columns import NUMERIC_FEATURES, RECORD_ID
from sheafline.models.hierarchy import LINKAGES, MAX_LEAVES, Dendrogram
from sheafline.models.ward import cut_ward_hierarchy
from sheafline.operators.bounded import (
    as_dicts,
    collect_bounded,
    create_local_dataframe,
    task_count,
)
from sheafline.operators.groups import cluster_profiles
from sheafline.operators.neighbours.linking import minimum_spanning_tree
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.ordering import with_row_number
from sheafline.operators.scaling import fill_nulls, fit_imputed_standard, fit_standard
from sheafline.plans.records import clean_records, standardised_points, tidy_records
from sheafline.plans.structure.personas import CLUSTER_COUNTS
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize, materialize_with_metric

_MERGE_SCHEMA = "linkage string, merge_no int, left_id int, right_id int, height double, point_count bigint"


def hierarchical_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run Ward clustering on all records and select the best of 2 to 7 clusters by silhouette.

    Records are first grouped into micro-clusters, which are merged using their exact sizes and
    means. Writes ``merges`` as CSV, and ``summary.json`` with each linkage's cophenetic
    correlation, each cut's silhouette score and the cluster profiles of the best cut.
    """
    records = tidy_records(spark, data_dir).select(RECORD_ID, *NUMERIC_FEATURES)
    scaler = fit_imputed_standard(records, NUMERIC_FEATURES)
    imputed = fill_nulls(
        records, {scaling.column: scaling.fill for scaling in scaler.scalings}
    )
    ward = cut_ward_hierarchy(imputed, RECORD_ID, scaler, CLUSTER_COUNTS)
    best_k = max(CLUSTER_COUNTS, key=lambda k: ward.silhouettes[k] or 0.0)
    clustered = ward.rows.withColumn(
        "cluster_id", col("cuts")[CLUSTER_COUNTS.index(best_k)]
    )

    trees = _build_dendrograms(ward.tree.centres, ward.tree.sizes)
    summary = {
        "cophenetic_correlations": {
            name: t.cophenetic_correlation() for name, t in trees.items()
        },
        "silhouettes": ward.silhouettes,
        "best_k": best_k,
        "profile": as_dicts(
            cluster_profiles(clustered, "cluster_id", NUMERIC_FEATURES)
        ),
    }
    outputs = OutputStore(spark, output_dir)
    outputs.small_csv("merges", _build_merge_table(spark, {"ward": ward.tree}))
    outputs.report("summary", summary)
    return clustered.select(
        RECORD_ID, "cuts", lit(best_k).alias("best_k"), "cluster_id"
    )


def single_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact single-linkage hierarchy: minimum spanning tree edges ranked by distance."""
    points = standardised_points(spark, data_dir, NUMERIC_FEATURES)
    edges = materialize(minimum_spanning_tree(points, Metric(len(NUMERIC_FEATURES))))
    return with_row_number(
        edges, ["distance", "left_id", "right_id"], "merge_no"
    ).selectExpr(
        "merge_no",
        "left_id AS left_record_id",
        "right_id AS right_record_id",
        "distance AS height",
    )


def profile_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance for each unordered pair of state-season profiles.

    The output size depends on the number of profiles, not the number of records.
    """
    numbered = with_row_number(
        _build_state_season_profiles(spark, data_dir), ["state", "season"], "place"
    )
    profiles, profile_count = materialize_with_metric(numbered, count("*"))
    left_profiles = profiles.filter(col("place") < profile_count - 1)
    left_profiles = left_profiles.repartition(
        task_count(spark, math.comb(profile_count, 2)), "place"
    )
    right_index = explode(sequence(col("place") + 1, lit(profile_count - 1))).alias(
        "place"
    )
    pairs = left_profiles.select(struct("*").alias("a"), right_index).join(
        profiles.select(struct("*").alias("b"), "place"), "place"
    )
    squared_diffs = (
        f"pow(a.point[{axis}] - b.point[{axis}], 2)"
        for axis in range(len(NUMERIC_FEATURES))
    )
    return pairs.selectExpr(
        "a.state AS state_a",
        "a.season AS season_a",
        "b.state AS state_b",
        "b.season AS season_b",
        f"sqrt({' + '.join(squared_diffs)}) AS distance",
    )


def linkage_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build state-season profile dendrograms with Ward, complete, average and single linkage."""
    merges = _build_merge_table(spark, _build_profile_dendrograms(spark, data_dir))
    return merges.withColumn("point_count", col("point_count").cast("int"))


def cophenetic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each linkage preserves the distances between state-season profiles."""
    rows = [
        (linkage, math.comb(len(tree.centres), 2), tree.cophenetic_correlation())
        for linkage, tree in _build_profile_dendrograms(spark, data_dir).items()
    ]
    return create_local_dataframe(
        spark, rows, "linkage string, pair_count bigint, correlation double"
    )


def _build_state_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean standardised feature vector, ``point``, per state and season."""
    records = clean_records(spark, data_dir)
    point = array(*map(avg, fit_standard(records, NUMERIC_FEATURES).scaled()))
    return records.groupBy("state", "season").agg(point.alias("point"))


def _build_profile_dendrograms(
    spark: SparkSession, data_dir: str
) -> dict[str, Dendrogram]:
    profiles = collect_bounded(
        _build_state_season_profiles(spark, data_dir), MAX_LEAVES, "growing profiles"
    )
    points = [profile.point for profile in sorted(profiles)]
    return _build_dendrograms(
        np.reshape(points, (-1, len(NUMERIC_FEATURES))), np.ones(len(points))
    )


def _build_dendrograms(centres: np.ndarray, sizes: np.ndarray) -> dict[str, Dendrogram]:
    return {linkage: Dendrogram.build(centres, sizes, linkage) for linkage in LINKAGES}


def _build_merge_table(spark: SparkSession, trees: dict[str, Dendrogram]) -> DataFrame:
    merges = [
        (linkage, merge_no, *merge)
        for linkage, tree in trees.items()
        for merge_no, merge in enumerate(tree.merges)
    ]
    return create_local_dataframe(spark, merges, _MERGE_SCHEMA)
