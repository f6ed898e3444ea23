"""A spatial index that partitions points into cells and runs neighbour joins in two shuffles."""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)

from sheafline.functions.constants import constant_array
from sheafline.operators import bounded
from sheafline.operators.matrices import apply_to_points, to_matrix
from sheafline.operators.neighbours.cells import CellContents, CellRouter, CellTree
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.visits import (
    LOCAL_RESULT_SCHEMA,
    REMOTE_RESULT_SCHEMA,
    Search,
)
from sheafline.sources.storage import materialize

# Every task receives all bounding boxes, so the cell count is capped. Past the cap, cells grow.
_MAX_CELLS = 500_000

# Points sampled per cell to choose boundaries. These affect partition balance, not results.
_SAMPLE_PER_CELL = 128
_CUTS_PER_STEP = 1_024


@dataclass(frozen=True)
class NeighbourIndex:
    """A spatial index over points with ``id``, ``point``, ``label`` and ``cell`` columns.

    The label is an arbitrary integer returned with each neighbour, such as its class.
    """

    points: DataFrame
    metric: Metric
    tree: CellTree
    contents: CellContents

    @classmethod
    def build(
        cls, points: DataFrame, metric: Metric, stored: bool = True
    ) -> "NeighbourIndex":
        """Partition materialized points into cells, preserving any other columns.

        Identical points cannot be split across cells, so heavily repeated points must be
        deduplicated before searching. If ``stored`` is false, cell assignments are recomputed each
        time the points are used.
        """
        tree = _partition_into_cells(points.select("point"), metric)
        label = col("label") if "label" in points.columns else lit(0)
        cell = apply_to_points(tree.locate, "point", "bigint")
        points = points.withColumns(
            {"cell": cell.cast("int"), "label": label.cast("bigint")}
        )
        points = materialize(points) if stored else points
        return cls(points, metric, tree, _collect_cell_stats(points, tree, metric))

    @property
    def size(self) -> int:
        """The number of points."""
        return int(self.contents.size.sum())

    @property
    def has_several_labels(self) -> bool:
        """Whether the index contains more than one distinct label."""
        return bool(
            self.contents.lowest_label.min() < self.contents.highest_label.max()
        )

    def relabelled(self, points: DataFrame) -> "NeighbourIndex":
        """Return an index over some or all of the points, with the same cells but new labels."""
        points = materialize(points)
        return replace(
            self,
            points=points,
            contents=_collect_cell_stats(points, self.tree, self.metric),
        )

    def nearest(
        self, count: int, queries: DataFrame | None = None, radius: float = math.inf
    ) -> DataFrame:
        """Find each query's ``count`` nearest points within the radius, breaking ties by lowest id.

        Queries have ``id``, ``point`` and ``label`` columns and default to the indexed points.
        The result has the query's ``id`` and ``label``, plus ``neighbours``: an array of (distance,
        id, label), nearest first.
        """
        local, remote = self._run(Search(self.metric, count, radius), queries)
        complete = local.filter(F.size("further_cells") == 0).select(remote.columns)
        partial = (
            local.filter(F.size("further_cells") > 0)
            .select(remote.columns)
            .union(remote)
        )
        nearest = F.slice(sort_array(flatten(collect_list("neighbours"))), 1, count)
        return complete.union(partial.groupBy("id", "label").agg(nearest))

    def closest_foreign(self, radius: float = math.inf) -> DataFrame:
        """Find each label's shortest edge to a different label within the radius.

        The label estimated to be most frequent is skipped, as the others will connect to it. The
        result has ``label``, ``other_label``, ``distance``, ``left_id`` and ``right_id``. Edges are
        ranked by distance and then by their ids, so ties break consistently across labels.
        """
        labels, label_indices = np.unique(
            self.contents.lowest_label, return_inverse=True
        )
        most_frequent_label = int(
            labels[np.bincount(label_indices, self.contents.size).argmax()]
        )
        local, remote = self._run(
            Search(self.metric, 1, radius, idle_label=most_frequent_label), None
        )
        matches = local.select(remote.columns).union(remote)
        pairs = matches.select("id", "label", explode("neighbours").alias("other"))
        shortest_edge = expr(
            "min(struct(other.distance, least(id, other.id) AS left_id,"
            " greatest(id, other.id) AS right_id, other.label AS other_label))"
        )
        return (
            pairs.groupBy("label")
            .agg(shortest_edge.alias("link"))
            .select("label", "link.*")
        )

    def _run(
        self, search: Search, queries: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return matches from each query's first cell (local) and other cells in range (remote)."""
        router = CellRouter(self.tree, self.contents, self.metric)
        check_skew = queries is not None or self.size > bounded.TASK_ROWS
        if queries is None:
            starts_in_own_cell = search.can_start_in(self.contents)
            queries = self._points_in(~starts_in_own_cell).filter(search.is_active())
        else:
            starts_in_own_cell = np.zeros(len(self.contents.size), bool)
        routed_queries = queries.withColumn("cell", search.first_cell(router))
        routed_queries = routed_queries.withColumn(
            "squared_radius", lit(search.radius**2)
        )
        local = self._meet(routed_queries, starts_in_own_cell, check_skew).applyInArrow(
            lambda group: search.first_visit(group, router, starts_in_own_cell),
            LOCAL_RESULT_SCHEMA,
        )
        local = materialize(local)
        routed_queries = local.withColumn("cell", explode("further_cells"))
        remote = self._meet(
            routed_queries, np.zeros_like(starts_in_own_cell), check_skew
        ).applyInArrow(lambda group: search.further_visit(group), REMOTE_RESULT_SCHEMA)
        return local, remote

    def _points_in(self, cell_mask: np.ndarray) -> DataFrame:
        """Filter points to the selected cells. If none are selected, Spark can prune the branch."""
        mask_array = constant_array(cell_mask.tolist(), "boolean")
        return self.points.filter(
            mask_array[col("cell")] if cell_mask.any() else lit(False)
        )

    def _meet(
        self, queries: DataFrame, is_required: np.ndarray, check_skew: bool
    ) -> GroupedData:
        """Group queries with the indexed points of their target cell, one group per task.

        Set ``check_skew`` if a cell may receive more queries than fit in a task. Queries are then
        counted first, so that the points of hot cells are replicated across several tasks and
        unneeded cells are skipped.
        """
        tasks_per_cell = np.ones(len(is_required), np.int64)
        if check_skew:
            cells, query_counts = (
                c.to_numpy() for c in queries.groupBy("cell").count().toArrow().columns
            )
            tasks_per_cell[~is_required] = 0
            tasks_per_cell[cells] = np.ceil(query_counts / bounded.TASK_ROWS)
        task_offsets = constant_array([0, *np.cumsum(tasks_per_cell).tolist()], "int")
        start = task_offsets[col("cell")]
        stop = task_offsets[col("cell") + 1]
        common_columns = ["id", "point", col("label").cast("bigint"), "cell"]
        salted_task = (start + pmod(F.hash("id"), stop - start)).alias("task")
        query_rows = queries.select(*common_columns, salted_task, "squared_radius")
        replica_tasks = posexplode(sequence(start, stop - 1)).alias("share_no", "task")
        index_rows = self.points.filter(start < stop).select(
            *common_columns, replica_tasks
        )
        task_rows = index_rows.unionByName(query_rows, allowMissingColumns=True)
        return bounded.group_by_task(task_rows, int(tasks_per_cell.sum()))


def _partition_into_cells(points: DataFrame, metric: Metric) -> CellTree:
    """Build the cell tree iteratively, splitting each cell from its own sample so that the number
    of points per task stays bounded regardless of the cell count."""
    num_points = points.count()
    target_size = max(
        bounded.rows_per_task(points.sparkSession, num_points), num_points / _MAX_CELLS
    )
    tree = CellTree.single_cell()
    cell_size = num_points
    while cell_size > target_size:
        cell_size = max(target_size, cell_size / _CUTS_PER_STEP)
        fraction = min(1.0, _SAMPLE_PER_CELL / cell_size)
        tree = _refine(
            tree, points.sample(fraction, seed=0), metric, cell_size * fraction
        )
    return tree


def _refine(
    tree: CellTree, sample: DataFrame, metric: Metric, cell_size: float
) -> CellTree:
    def build_subtree(cell_points: pa.Table) -> pa.Table:
        subtree = CellTree.grow(to_matrix(cell_points["point"]), metric, cell_size)
        nodes = {name: [values] for name, values in vars(subtree).items()}
        return pa.table({"cell": cell_points["cell"][:1], **nodes})

    sample_with_cells = sample.withColumn(
        "cell", apply_to_points(tree.locate, "point", "bigint")
    )
    schema = "cell bigint, axis array<bigint>, cut array<double>, left array<bigint>"
    subtrees = (
        sample_with_cells.groupBy("cell").applyInArrow(build_subtree, schema).collect()
    )
    return tree.graft(
        (cell, CellTree(*map(np.array, nodes))) for cell, *nodes in sorted(subtrees)
    )


def _collect_cell_stats(
    points: DataFrame, tree: CellTree, metric: Metric
) -> CellContents:
    """Collect each cell's point count, bounding box and label range to the driver."""
    low, high = (
        ", ".join(f"{agg_func}(point[{axis}])" for axis in range(metric.axes))
        for agg_func in ("min", "max")
    )
    agg_exprs = [
        "count(*)",
        f"array({low})",
        f"array({high})",
        "min(label)",
        "max(label)",
    ]
    cells, *columns = (
        points.groupBy("cell").agg(*map(expr, agg_exprs)).toArrow().columns
    )
    contents = CellContents.empty(len(tree.leaves), metric.axes)
    if len(cells):
        for values, column in zip(contents, columns):
            values[cells.to_numpy()] = (
                column.to_numpy() if values.ndim == 1 else to_matrix(column)
            )
    return contents
