"""Rule-based and density-based segmentation of records."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sheafline.columns import MEASURES, NUMERIC_COLUMNS, NUMERIC_FEATURES, RECORD_ID
from sheafline.functions.agronomy import (
    ADVISORY_RULE,
    PERSONA_RULE,
    SCORING_RULE,
    VIEW_RULE,
    ZONES,
)
from sheafline.models.pca import pca_projection_columns
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.encoding import fit_numeric_space
from sheafline.operators.groups import cluster_profiles
from sheafline.operators.matrices import packed_blocks
from sheafline.operators.neighbours.density import NOISE, dbscan
from sheafline.operators.scaling import fit_imputed_standard
from sheafline.operators.silhouette import silhouettes
from sheafline.plans.records import clean_records, standardised_points, tidy_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import materialize

DENSITY_RADIUS = 1.0
DENSITY_MIN_POINTS = 10


def classify_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every clean record a zone under each of the four rule sets, for comparison."""
    return clean_records(spark, data_dir).select(
        RECORD_ID,
        PERSONA_RULE.zone().alias("persona_zone"),
        SCORING_RULE.zone().alias("scoring_zone"),
        ADVISORY_RULE.zone().alias("advisory_zone"),
        VIEW_RULE.zone().alias("view_zone"),
    )


def zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scoring zones: size, share, feature means and deviations from overall means."""
    zoned_records = clean_records(spark, data_dir).withColumn(
        "zone_name", SCORING_RULE.zone()
    )
    return cluster_profiles(zoned_records, "zone_name", NUMERIC_COLUMNS)


def zone_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score per scoring zone and overall ('all')."""
    schema = "zone_name string, record_count bigint, silhouette double"
    records = clean_records(spark, data_dir)
    feature_space = fit_numeric_space(records, MEASURES)
    if not feature_space.row_count:
        return create_local_dataframe(spark, [("all", 0, None)], schema)
    labelled_point = feature_space.point(SCORING_RULE.zone(range(len(ZONES))))
    with packed_blocks(
        records, RECORD_ID, labelled_point, feature_space.row_count
    ) as blocks:
        (scores,) = silhouettes(
            blocks, lambda block: (block[:, :-1], block[:, -1:].astype(np.int64))
        )
    zone_rows = [
        (ZONES[zone], scores.sizes[zone], scores.mean(zone))
        for zone in np.flatnonzero(scores.sizes)
    ]
    return create_local_dataframe(
        spark, [*zone_rows, ("all", feature_space.row_count, scores.mean())], schema
    )


def density_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster all records with DBSCAN, labelling outliers as noise (-1).

    Writes ``cluster_sizes`` as CSV, and the parameters and counts to ``summary.json``.
    """
    points = standardised_points(spark, data_dir, NUMERIC_FEATURES)
    clusters = dbscan(points, len(NUMERIC_FEATURES), DENSITY_RADIUS, DENSITY_MIN_POINTS)
    clusters = materialize(clusters.withColumnRenamed("id", RECORD_ID))
    outputs = OutputStore(spark, output_dir)
    counts = clusters.selectExpr(
        "max(cluster_id) + 1 AS cluster_count",
        f"count_if(cluster_id = {NOISE}) AS noise_count",
        f"100 * avg(int(cluster_id = {NOISE})) AS noise_pct",
    )
    outputs.csv(
        "cluster_sizes",
        clusters.groupBy("cluster_id").agg(count("*").alias("record_count")),
    )
    outputs.report(
        "summary",
        {
            "radius": DENSITY_RADIUS,
            "min_points": DENSITY_MIN_POINTS,
            **counts.first().asDict(),
        },
    )
    return clusters


def density_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every record's features onto two principal components, labelled by DBSCAN cluster."""
    records = tidy_records(spark, data_dir)
    scaler = fit_imputed_standard(records, NUMERIC_FEATURES)
    point_columns = col(RECORD_ID).alias("id"), scaler.point().alias("point")
    points = records.select(*point_columns, *pca_projection_columns(records, scaler))
    clusters = dbscan(points, len(NUMERIC_FEATURES), DENSITY_RADIUS, DENSITY_MIN_POINTS)
    return clusters.select(
        col("id").alias(RECORD_ID), "cluster_id", *points.columns[2:]
    )
