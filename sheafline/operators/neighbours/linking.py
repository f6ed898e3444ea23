"""Exact single-linkage clustering.

Enumerating all close pairs would be quadratic in dense regions. Instead, each component repeatedly
merges with its nearest component (Boruvka's algorithm). Each iteration yields one edge per
component and typically reduces the component count to a quarter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sheafline.operators.graphs.components import connected_components, relabel
from sheafline.operators.joins import Lookup
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.spanning import spanning_links
from sheafline.sources.storage import materialize, scratch_table


def minimum_spanning_tree(points: DataFrame, metric: Metric) -> DataFrame:
    """Return the n - 1 minimum spanning tree edges, with ``left_id < right_id`` and ``distance``."""
    distinct = points.groupBy("point").agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct = materialize(distinct)
    edges = spanning_links(NeighbourIndex.build(distinct.select("id", "point"), metric))
    duplicate_lookup = Lookup.measured(
        distinct.filter("copies > 1").selectExpr("point", "id AS first_id")
    )
    duplicates = duplicate_lookup.join(points, ["point"], spread_by="id").filter(
        "id != first_id"
    )
    return edges.union(duplicates.selectExpr("first_id", "id", "0D"))


def merge_closest(index: NeighbourIndex, radius: float) -> DataFrame:
    """Merge labels until no two are within the radius, and return the relabelled points."""
    while index.has_several_labels:
        edges = scratch_table(index.closest_foreign(radius))
        if edges.isEmpty():
            break
        components = connected_components(
            edges.selectExpr("label AS a", "other_label AS b")
        )
        index = index.relabelled(
            relabel(index.points, "label", components, spread_by="id")
        )
    return index.points
