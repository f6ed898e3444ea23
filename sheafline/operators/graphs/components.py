"""Connected components by repeated contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by, xxhash64

from sheafline.operators import bounded
from sheafline.operators.joins import Lookup
from sheafline.sources.storage import scratch_table


def connected_components(edges: DataFrame) -> Lookup:
    """Map each ``node`` in the materialized edges ``(a, b)`` to its ``component`` id.

    A component is identified by one of its nodes. Each iteration merges every node with its
    lowest-hash neighbour. This shrinks any graph, including long chains, by a constant factor, and
    repeats until the remaining edges fit in one task.
    """
    edges = edges.filter("a != b")
    if edges.count() <= bounded.TASK_ROWS:
        return Lookup(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node bigint, component bigint"
            ),
            is_small=True,
        )
    adjacency = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")
    leader = min_by("other", xxhash64("other")).alias("component")
    leaders = Lookup.measured(adjacency.groupBy("node").agg(leader))
    contracted = relabel(
        relabel(edges, "a", leaders, spread_by="b"), "b", leaders, spread_by="a"
    )
    leader_components = connected_components(scratch_table(contracted.distinct()))
    return Lookup.measured(
        relabel(leaders.table, "component", leader_components, spread_by="node")
    )


def relabel(
    df: DataFrame, column: str, components: Lookup, spread_by: str
) -> DataFrame:
    """Replace the node ids in a column with component ids, leaving unmatched nodes unchanged."""
    lookup = components.select(f"node AS {column}", "component AS _component")
    joined = lookup.join(df, [column], spread_by, "left")
    return joined.withColumn(column, coalesce("_component", column)).select(df.columns)


def min_component_ids(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node id in each node's component; ``edges`` has one column per edge.

    Each root is hooked to its lowest neighbouring root until no edge connects different roots.
    """
    root = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (
        pairs := [[column.to_numpy() for column in batch.columns] for batch in batches]
    ):
        return
    nodes, edges = np.unique(np.hstack(pairs), return_inverse=True)
    yield pa.record_batch(
        {"node": nodes, "component": nodes[min_component_ids(edges, len(nodes))]}
    )
