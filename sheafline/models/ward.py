"""Ward hierarchical clustering of the full dataset, using micro-clusters as leaves."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from sheafline.functions.constants import constant_array
from sheafline.models.hierarchy import Dendrogram
from sheafline.models.kmeans import CentreModel, find_nearest_centres
from sheafline.operators.bounded import balanced
from sheafline.operators.matrices import packed_blocks
from sheafline.operators.micro_clusters import build_micro_clusters
from sheafline.operators.scaling import Scaler
from sheafline.operators.silhouette import silhouettes
from sheafline.sources.storage import materialize


@dataclass(frozen=True)
class WardCuts:
    """The dendrogram, the mean silhouette score of each cut, and the rows with a ``cuts`` column.

    ``cuts`` holds a row's cluster label for each cut. Clusters are numbered from 1 in order of
    their minimum key.
    """

    tree: Dendrogram
    silhouettes: dict[int, float | None]
    rows: DataFrame


def cut_ward_hierarchy(
    df: DataFrame,
    key: str,
    scaler: Scaler,
    cluster_counts: Sequence[int],
    num_micro_clusters: int = 512,
) -> WardCuts:
    """Assign rows to micro-clusters, merge these by Ward linkage and cut at each cluster count."""
    row_count = df.count()
    with packed_blocks(df, key, scaler.point(), row_count) as blocks:
        centres = build_micro_clusters(blocks, num_micro_clusters)["centre"].copy()
        leaf_id = CentreModel(scaler, centres).cluster()
        assigned_df = materialize(
            balanced(df, key, row_count).withColumn("leaf", leaf_id)
        )
        leaves, sizes, means = _compute_leaf_stats(assigned_df, key, scaler)
        tree = Dendrogram.build(means, sizes, "ward")
        cuts = np.zeros((len(centres), len(cluster_counts)), np.int64)
        cuts[leaves] = np.column_stack([tree.cut(count) for count in cluster_counts])
        scores = silhouettes(
            blocks, lambda points: (points, cuts[find_nearest_centres(points, centres)])
        )
    labels = constant_array((cuts + 1).tolist(), "array<int>")[col("leaf")]
    mean_scores = {count: score.mean() for count, score in zip(cluster_counts, scores)}
    return WardCuts(
        tree, mean_scores, assigned_df.withColumn("cuts", labels).drop("leaf")
    )


def _compute_leaf_stats(
    assigned_df: DataFrame, key: str, scaler: Scaler
) -> tuple[np.ndarray, ...]:
    """Return the IDs, sizes and means of the non-empty leaves, ordered by minimum key."""
    mean = array(*map(avg, scaler.scaled()))
    stats_df = assigned_df.groupBy("leaf").agg(
        F.count("*"), mean, F.min(key).alias("lowest_key")
    )
    *columns, _ = zip(*sorted(stats_df.collect(), key=lambda row: row.lowest_key))
    return tuple(map(np.array, columns))
