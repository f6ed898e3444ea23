"""k-means clustering of clean records into zones, using their standardised measures."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at

from sheafline.columns import MEASURES, RECORD_ID, TARGET
from sheafline.functions.constants import constant_array
from sheafline.models.kmeans import (
    CentreModel,
    Clustering,
    fit_kmeans,
    compute_mean_silhouettes,
)
from sheafline.models.pca import PrincipalComponents, scaled_covariance
from sheafline.operators.bounded import as_dicts, create_local_dataframe
from sheafline.operators.encoding import fit_numeric_space
from sheafline.operators.matrices import Blocks, packed_blocks
from sheafline.operators.scaling import Scaler
from sheafline.plans.records import clean_records
from sheafline.sources.outputs import OutputStore
from sheafline.sources.saved_models import save_model

CLUSTER_COUNTS = range(2, 8)

# The names of the three zones, from the highest mean yield to the lowest.
PERSONAS = (
    "High-Yield Intensive Agro-Zone",
    "Rainfed Balanced Agro-Zone",
    "Arid / Moisture-Deficit Agro-Zone",
)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means with 2 to 7 clusters by inertia and silhouette."""
    with _pack_scaled_blocks(clean_records(spark, data_dir)) as (_, blocks):
        return _compare_cluster_counts(
            spark, blocks, fit_kmeans(blocks, CLUSTER_COUNTS)
        )


def kmeans_personas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the clean records into three zones by k-means, named by their rank in mean yield.

    Saves the ``model`` and writes ``summary.json`` with the zone profiles and the sweep over k.
    """
    records = clean_records(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    with _pack_scaled_blocks(records) as (scaler, blocks):
        fits = fit_kmeans(blocks, CLUSTER_COUNTS)
        sweep = _compare_cluster_counts(spark, blocks, fits)
    clusters = _sort_clusters_by_yield(fits[len(PERSONAS)])
    profiles = [
        {
            "persona": persona,
            "record_count": int(size),
            "record_pct": 100 * size / clusters.sizes.sum(),
            "means": dict(zip(MEASURES, means)),
        }
        for persona, size, means in zip(
            PERSONAS, clusters.sizes, scaler.unscale(clusters.means)
        )
    ]
    model = CentreModel(scaler, clusters.centres)
    save_model(spark, model, outputs.path("model"))
    outputs.report(
        "summary", {"personas": profiles, "sweep": as_dicts(sweep.drop("centres"))}
    )
    return _with_persona(records, model).select(RECORD_ID, "cluster_id", "persona")


def persona_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every clean record onto the first two principal components, labelled by zone."""
    records = clean_records(spark, data_dir)
    with _pack_scaled_blocks(records) as (scaler, blocks):
        clusters = _sort_clusters_by_yield(
            fit_kmeans(blocks, range(2, len(PERSONAS) + 1))[len(PERSONAS)]
        )
    pc1, pc2, *_ = PrincipalComponents.of(
        scaler, *scaled_covariance(records, scaler)
    ).scores()
    return _with_persona(records, CentreModel(scaler, clusters.centres)).select(
        RECORD_ID, "cluster_id", "persona", pc1.alias("pc1"), pc2.alias("pc2")
    )


@contextmanager
def _pack_scaled_blocks(records: DataFrame) -> Iterator[tuple[Scaler, Blocks]]:
    feature_space = fit_numeric_space(records, MEASURES)
    with packed_blocks(
        records, RECORD_ID, feature_space.point(), feature_space.row_count
    ) as blocks:
        yield feature_space.scaler, blocks


def _compare_cluster_counts(
    spark: SparkSession, blocks: Blocks, fits: dict[int, Clustering]
) -> DataFrame:
    """Return one row of metrics per k, skipping any k above the number of distinct records."""
    silhouettes = compute_mean_silhouettes(blocks, fits)
    rows = [
        (k, fit.centres.tolist(), fit.inertia, silhouettes[k])
        for k, fit in fits.items()
        if len(fit.centres) == k
    ]
    schema = "k int, centres array<array<double>>, inertia double, silhouette double"
    return create_local_dataframe(spark, rows, schema)


def _sort_clusters_by_yield(fit: Clustering) -> Clustering:
    order = np.argsort(-fit.means[:, MEASURES.index(TARGET)], kind="stable")
    return Clustering(
        fit.centres[order], fit.sizes[order], fit.means[order], fit.inertia
    )


def _with_persona(records: DataFrame, model: CentreModel) -> DataFrame:
    persona = element_at(constant_array(PERSONAS, "string"), col("cluster_id"))
    return records.withColumn("cluster_id", model.cluster() + 1).withColumn(
        "persona", persona
    )
