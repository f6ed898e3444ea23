"""Least-cost routes from farms to markets."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators.graphs.paths import shortest_paths
from sheafline.operators.joins import Lookup
from sheafline.sources.tables import read_table


def least_cost_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in the weighted road graph, and its cost, for each requested route."""
    edges = read_table(spark, data_dir, "route_edges").toDF(
        "source", "target", "weight"
    )
    routes = read_table(spark, data_dir, "route_requests").toDF(
        "route_id", "start", "goal"
    )
    route_paths = Lookup.measured(shortest_paths(edges, routes)).join(
        routes, ["start", "goal"], "route_id", "left"
    )
    return route_paths.selectExpr(
        "route_id",
        "start AS start_node",
        "goal AS goal_node",
        "cost IS NOT NULL AS reachable",
        "cost AS total_cost",
        "path AS path_nodes",
    )
