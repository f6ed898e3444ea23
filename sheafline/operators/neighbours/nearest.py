"""Nearest-neighbour search over records, and the scores derived from it.

A single point may account for a third of all rows, but ties are broken by lowest id, so only its
first few duplicates can ever be returned as neighbours. Only those are searched; results for the
remaining duplicates are derived from theirs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, xxhash64

from sheafline.operators.joins import Lookup
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.outliers import indexed_outlier_factors
from sheafline.operators.ordering import top_per_group
from sheafline.sources.storage import materialize


def index_deduplicated_points(
    points: DataFrame, metric: Metric, max_copies: int
) -> NeighbourIndex:
    """Index the ``max_copies`` lowest ids of each distinct point, ranked in ``copy_no``."""
    # Leading with a hash lets the sort compare numbers instead of arrays.
    deduplicated = top_per_group(
        points, [xxhash64("point"), "point"], ["id"], max_copies, "copy_no"
    )
    return NeighbourIndex.build(materialize(deduplicated), metric)


def k_nearest_neighbours(points: DataFrame, metric: Metric, count: int) -> DataFrame:
    """Return each point's ``count`` nearest neighbours, excluding the point itself.

    The result has ``id``, ``place`` (the 1-based rank), ``neighbour_id`` and ``distance``.
    """
    index = index_deduplicated_points(points, metric, count + 1)
    neighbours = materialize(index.nearest(count + 1).drop("label"))
    last_indexed = index.points.filter(col("copy_no") > count).join(
        neighbours.hint("merge"), "id"
    )
    duplicate_lookup = Lookup.measured(
        last_indexed.selectExpr("point", "id AS last_id", "neighbours")
    )
    duplicates = duplicate_lookup.join(points, ["point"], spread_by="id").filter(
        "id > last_id"
    )
    return _exclude_self_matches(
        neighbours.union(duplicates.select(neighbours.columns)), count
    )


def kth_distances(points: DataFrame, metric: Metric, k: int) -> DataFrame:
    """Return each point's ``distance`` to its ``k``-th nearest point, counting itself as the first.

    The result is empty if there are fewer than ``k`` points.
    """
    index = index_deduplicated_points(points, metric, k)
    results = index.nearest(k)
    results = results.select("id", array_max("neighbours.distance").alias("distance"))
    return _restore_duplicates(points, results, "distance", 0.0).filter(
        lit(index.size >= k)
    )


def outlier_factors(points: DataFrame, metric: Metric, count: int) -> DataFrame:
    """Compute each point's local outlier factor (Breunig et al. 2000) over ``count`` neighbours.

    ``outlier_factor`` replaces the ``point`` column. Other columns bypass the search unchanged.
    """
    index = NeighbourIndex.build(points.select("id", "point"), metric, stored=False)
    factors = indexed_outlier_factors(index, count)
    passthrough = points.drop("point")
    return (
        factors
        if passthrough.columns == ["id"]
        else passthrough.join(factors.hint("merge"), "id")
    )


def _exclude_self_matches(neighbours: DataFrame, count: int) -> DataFrame:
    """Explode to one row per neighbour, dropping self-matches and re-ranking the rest."""
    rank_expr = "position + if(own_place BETWEEN 1 AND position, 0, 1) AS place"
    return (
        neighbours.selectExpr("*", "array_position(neighbours.id, id) AS own_place")
        .selectExpr("id", "own_place", "posexplode(neighbours) AS (position, other)")
        .selectExpr("id", rank_expr, "other.id AS neighbour_id", "other.distance")
        .filter(f"neighbour_id != id AND place <= {count}")
    )


def _restore_duplicates(
    points: DataFrame, results: DataFrame, column: str, fill_value: float
) -> DataFrame:
    """Add back the duplicates excluded from the search, setting ``column`` to ``fill_value``.

    A constant is sufficient because all their neighbours are duplicates of the same point.
    """
    return (
        points.drop("point")
        .join(results.hint("merge"), "id", "left")
        .fillna({column: fill_value})
    )
