"""Exact DBSCAN (Ester et al. 1996) that avoids enumerating point pairs in dense regions.

Space is partitioned into tiles. Two tiles along every axis form a box whose diagonal is the radius,
so all points in a box are neighbours and a count is enough to identify dense regions. Each tile
belongs to two such boxes, from grids offset by one tile, and this overlap connects the tiles of a
dense region. Only the remaining points need a neighbour search, and a final merge step adds any
missing edges.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    size,
    when,
)

from sheafline.operators.graphs.components import connected_components, relabel
from sheafline.operators.joins import Lookup
from sheafline.operators.neighbours.linking import merge_closest
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.nearest import index_deduplicated_points
from sheafline.operators.ordering import with_row_number
from sheafline.sources.storage import materialize

NOISE = -1

# Shrink tiles by this fraction so rounding cannot put points more than the radius apart in one box.
_TILE_MARGIN = 1e-6


def dbscan(
    points: DataFrame, num_axes: int, radius: float, min_points: int
) -> DataFrame:
    """Cluster the points, replacing the ``point`` column with ``cluster_id`` and ``is_core``.

    A core point has at least ``min_points`` points within the radius, including itself. Clusters
    are numbered from 0 in order of their lowest core point id. A border point gets the lowest
    cluster id among its core neighbours, and all other points are labelled ``NOISE``.
    """
    tiled = points.withColumn("tile", _tile_coordinates(num_axes, radius))
    tile_stats = Lookup.measured(_compute_tile_stats(tiled, min_points))
    labels = tile_stats.select("tile", "tile_id", "tile_id AS label", "is_dense")
    tiled = labels.join(tiled, ["tile"], spread_by="id").drop("tile")
    index_input = tiled.select("id", "point", "tile_id", "label", "is_dense")
    index = index_deduplicated_points(index_input, Metric(num_axes), min_points)

    neighbours = index.nearest(min_points, index.points.filter("NOT is_dense"), radius)
    neighbours = materialize(
        neighbours.withColumn("is_core", size("neighbours") == min_points)
    )
    non_core_ids = neighbours.filter("NOT is_core").select("id")
    core_neighbours = _core_tiles_nearby(neighbours, non_core_ids)

    box_edges = tile_stats.table.select("tile_id", explode("linked_ids"))
    search_edges = core_neighbours.filter("is_core").select("label", "tile_id")
    components = connected_components(
        materialize(box_edges.union(search_edges).toDF("a", "b"))
    )
    core_points = relabel(
        index.points.join(non_core_ids, "id", "left_anti"),
        "label",
        components,
        spread_by="id",
    )
    core_points = merge_closest(index.relabelled(core_points), radius)

    clusters = _assign_cluster_ids(core_points)
    clustered = clusters.join(tiled, ["tile_id"], spread_by="id", how="left")
    return clustered.join(
        _assign_border_points(non_core_ids, core_neighbours, clusters), "id", "left"
    ).selectExpr(
        *points.drop("point").columns,
        "coalesce(fringe_cluster_id, cluster_id) AS cluster_id",
        "fringe_cluster_id IS NULL AS is_core",
    )


def _tile_coordinates(num_axes: int, radius: float) -> Column:
    tile_width = radius / math.sqrt(num_axes) / 2 * (1 - _TILE_MARGIN)
    return array(*(floor(col("point")[axis] / tile_width) for axis in range(num_axes)))


def _compute_tile_stats(tiled: DataFrame, min_points: int) -> DataFrame:
    """Return each non-empty tile's lowest point id, size, density flag and linked tile ids.

    All points in a dense tile are guaranteed to be core points.
    """
    box_windows = [
        Window.partitionBy(expr(f"transform(tile, t -> (t + {offset}) >> 1)"))
        for offset in (0, 1)
    ]
    is_dense = (
        greatest(*(F.sum("size").over(window) for window in box_windows)) >= min_points
    )
    min_dense_id = F.min(when(col("is_dense"), col("tile_id")))
    linked_ids = array(*(min_dense_id.over(window) for window in reversed(box_windows)))
    return (
        tiled.groupBy("tile")
        .agg(F.min("id").alias("tile_id"), count("*").alias("size"))
        .withColumn("is_dense", is_dense)
        .withColumn("linked_ids", when(col("is_dense"), linked_ids))
    )


def _core_tiles_nearby(neighbours: DataFrame, non_core_ids: DataFrame) -> DataFrame:
    """Pair each query point with the ``tile_id`` of every core point among its neighbours."""
    return (
        neighbours.withColumn("other", explode("neighbours"))
        .selectExpr(
            "id", "label", "is_core", "other.id AS other_id", "other.label AS tile_id"
        )
        .join(non_core_ids.toDF("other_id"), "other_id", "left_anti")
    )


def _assign_cluster_ids(core_points: DataFrame) -> Lookup:
    """Build a lookup from ``tile_id`` to the ``cluster_id`` of the tile's core points."""
    min_id = F.min("id").alias("id")
    tiles = materialize(core_points.groupBy("label", "tile_id").agg(min_id))
    cluster_ids = with_row_number(
        tiles.groupBy("label").agg(min_id), ["id"], "cluster_id"
    )
    tile_clusters = Lookup.measured(cluster_ids.drop("id")).join(
        tiles, ["label"], spread_by="tile_id"
    )
    return Lookup.measured(
        tile_clusters.selectExpr("tile_id", "int(cluster_id) AS cluster_id")
    )


def _assign_border_points(
    non_core_ids: DataFrame, core_neighbours: DataFrame, clusters: Lookup
) -> DataFrame:
    """Assign each non-core point the lowest cluster id among its core neighbours, or ``NOISE``.

    A non-core point has fewer neighbours than were requested, so its list is never truncated.
    """
    candidates = clusters.join(
        core_neighbours.filter("NOT is_core"), ["tile_id"], spread_by="id"
    )
    candidates = candidates.select("id", "cluster_id").unionByName(
        non_core_ids, allowMissingColumns=True
    )
    min_cluster_id = coalesce(F.min("cluster_id"), lit(NOISE))
    return candidates.groupBy("id").agg(min_cluster_id.alias("fringe_cluster_id"))
