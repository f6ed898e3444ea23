"""Weighted shortest paths for many (start, goal) pairs at once.

Costs propagate backwards from the goals, so all pairs with the same goal share one search. Edges
are stored once, range-partitioned by node into blocks. Each superstep reads only the blocks that
received an improved cost, relaxes each to convergence, and sends out the changed labels. The number
of supersteps depends on how often a shortest path crosses a block boundary, not on its length.
Paths are then reconstructed the same way, from the requested starts only.
"""

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    collect_set,
    count_distinct,
    expr,
    flatten,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.functions.numbers import is_finite
from sheafline.operators.bounded import dealt_by_task, group_by_task, task_count
from sheafline.operators.graphs.blocks import Block, pack_block
from sheafline.operators.ordering import ordered_list
from sheafline.sources.storage import (
    materialize,
    materialize_with_metric,
    scratch_table,
)

_RELAXATION_SCHEMA = "task int, goal bigint, labels binary, offers binary"
_PATH_SEGMENT_SCHEMA = (
    "task int, goal bigint, start bigint, home int, node bigint, leg int, cost double, "
    "passed array<bigint>"
)


def shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``cost`` and ``path`` for each distinct, reachable ``(start, goal)`` pair.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Edges with a null, non-finite or
    negative weight are ignored. If there are fewer starts than goals, the search runs from the
    starts instead.
    """
    valid_edges = edges.where(is_finite(col("weight")) & (col("weight") >= 0))
    pairs = materialize(pairs.select("start", "goal").distinct())
    start_count, goal_count = pairs.agg(
        count_distinct("start"), count_distinct("goal")
    ).collect()[0]
    if goal_count > start_count:
        reversed_edges = valid_edges.selectExpr(
            "target AS source", "source AS target", "weight"
        )
        paths = shortest_paths(
            reversed_edges, pairs.selectExpr("goal AS start", "start AS goal")
        )
        return paths.selectExpr(
            "goal AS start", "start AS goal", "cost", "reverse(path) AS path"
        )
    search = _Search(valid_edges)
    nontrivial_pairs = pairs.where("start != goal")
    search.spread_costs(nontrivial_pairs.select("goal").distinct())
    trivial_paths = pairs.where("start = goal").selectExpr(
        "*", "0D AS cost", "array(start) AS path"
    )
    return search.trace(nontrivial_pairs).union(trivial_paths)


class _Search:
    """Search state: the stored edge blocks and the superstep holding each block's latest labels."""

    def __init__(self, edges: DataFrame):
        self._count = task_count(edges.sparkSession, edges.count())
        deduplicated = edges.groupBy("source", "target").agg(
            F.min("weight").alias("weight")
        )
        partitioned = deduplicated.repartitionByRange(self._count, "source", "target")
        edges = scratch_table(partitioned.withColumn("task", spark_partition_id()))
        self._homes = edges.select("source", "task").distinct()
        self._entrances = edges.selectExpr(
            "target AS source", "task AS listener"
        ).distinct()
        listeners = self._homes.join(self._entrances, "source").where(
            "task != listener"
        )
        by_block = group_by_task(edges.unionByName(listeners, True), self._count)
        self._blocks = scratch_table(
            by_block.applyInArrow(
                pack_block, "task int, edges binary, listeners binary"
            )
        )
        self._steps: list[DataFrame] = []
        self._latest_step: dict[int, int] = {}

    def spread_costs(self, goals: DataFrame) -> None:
        """Compute the shortest-path label of every node that can reach a goal."""
        seeds = goals.join(self._entrances.toDF("goal", "task"), "goal")
        step, active_blocks = _materialize_superstep(
            seeds.withColumn("offers", lit(b"")), "offers IS NOT NULL"
        )
        while active_blocks:
            messages = step.where("offers IS NOT NULL").select("task", "goal", "offers")
            relaxed = self._visit(
                active_blocks, messages, Block.relax, _RELAXATION_SCHEMA
            )
            self._latest_step |= dict.fromkeys(active_blocks, len(self._steps))
            step, active_blocks = _materialize_superstep(relaxed, "offers IS NOT NULL")
            self._steps.append(step.where("labels IS NOT NULL").drop("offers"))

    def trace(self, pairs: DataFrame) -> DataFrame:
        """Reconstruct the shortest paths from the labels.

        If a start node's edges span several blocks, each block is tried and the best path is kept.
        """
        cursors = pairs.join(self._homes.toDF("start", "task"), "start")
        cursors = cursors.selectExpr("*", "task AS home", "start AS node", "0 AS leg")
        segments = [
            pairs.sparkSession.createDataFrame([], _PATH_SEGMENT_SCHEMA).limit(0)
        ]
        cursors, active_blocks = _materialize_superstep(cursors, "task >= 0")
        while active_blocks:
            pending = cursors.where("task >= 0").drop("cost", "passed")
            advanced = self._visit(
                active_blocks, pending, Block.follow, _PATH_SEGMENT_SCHEMA
            )
            cursors, active_blocks = _materialize_superstep(advanced, "task >= 0")
            segments.append(cursors)
        path = array_prepend(flatten(ordered_list("passed", "leg")), col("start"))
        all_segments = reduce(DataFrame.union, segments).repartition("start", "goal")
        candidates = all_segments.groupBy("start", "goal", "home").agg(
            F.max("cost").alias("cost"), path.alias("path")
        )
        best = F.min(struct("cost", size("path"), "path")).alias("best")
        best_paths = candidates.groupBy("start", "goal").agg(best)
        return best_paths.select("start", "goal", "best.cost", "best.path")

    def _visit(
        self,
        active_blocks: list[int],
        messages: DataFrame,
        handler: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``handler`` on each active block with its labels and messages, once per goal."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for _, block_rows in itertools.groupby(rows, itemgetter("task")):
                block = Block(next(block_rows))
                for goal, (*goal_rows,) in itertools.groupby(
                    block_rows, itemgetter("goal")
                ):
                    labels = next(
                        filter(None, (row.get("labels") for row in goal_rows)), None
                    )
                    goal_messages = [row for row in goal_rows if not row.get("labels")]
                    output_rows = list(handler(block, goal, labels, goal_messages))
                    yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

        blocks_by_step = defaultdict(list)
        for block_id in self._latest_step.keys() & active_blocks:
            blocks_by_step[self._latest_step[block_id]].append(block_id)
        rows = messages.unionByName(
            _of_blocks(self._blocks, active_blocks), allowMissingColumns=True
        )
        for step, block_ids in blocks_by_step.items():
            stored_labels = _of_blocks(self._steps[step], block_ids)
            rows = rows.unionByName(stored_labels, allowMissingColumns=True)
        # The row holding a block's edges has a null goal, so it sorts first.
        sorted_rows = dealt_by_task(rows, self._count).sortWithinPartitions(
            "task", "goal"
        )
        return sorted_rows.mapInArrow(process_partition, schema)


def _of_blocks(rows: DataFrame, numbers: Iterable[int]) -> DataFrame:
    """Filter to the given block ids. Each file holds one block, so the scan skips the others."""
    return rows.where(f"task IN ({', '.join(map(str, numbers))})")


def _materialize_superstep(
    rows: DataFrame, message_filter: str
) -> tuple[DataFrame, list[int]]:
    """Materialize a superstep's rows and return them with the destination blocks of its messages."""
    return materialize_with_metric(
        rows, collect_set(when(expr(message_filter), col("task")))
    )
