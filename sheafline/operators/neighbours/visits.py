"""Per-task logic for a distributed neighbour search.

A task's input holds the indexed points of one cell and the queries routed to it. Only queries have
a ``squared_radius``. Only indexed points have a ``share_no``, which numbers a skewed cell's tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, lit

from sheafline.operators.matrices import to_matrix
from sheafline.operators.neighbours.cell_search import CellSearch
from sheafline.operators.neighbours.cells import CellContents, CellRouter, Queries
from sheafline.operators.neighbours.metric import Metric

REMOTE_RESULT_SCHEMA = "id bigint, label bigint, neighbours array<struct<distance: double, id: bigint, label: bigint>>"
LOCAL_RESULT_SCHEMA = f"{REMOTE_RESULT_SCHEMA}, point array<double>, squared_radius double, further_cells array<int>"


@dataclass(frozen=True)
class Search:
    """A search for ``count`` neighbours within a radius.

    If ``idle_label`` is set, queries match only neighbours whose label differs from their own, and
    points labelled ``idle_label`` are not used as queries.
    """

    metric: Metric
    count: int
    radius: float
    idle_label: int | None = None

    @property
    def _is_foreign(self) -> bool:
        return self.idle_label is not None

    def is_active(self) -> Column:
        """Return a predicate selecting the indexed points that are used as queries."""
        return col("label") != self.idle_label if self._is_foreign else lit(True)

    def can_start_in(self, cells: CellContents) -> np.ndarray:
        """Flag cells that can bound their points' radii locally, avoiding an initial shuffle."""
        if self._is_foreign:
            return cells.lowest_label != cells.highest_label
        return cells.size >= min(self.count, cells.size.max())

    def first_cell(self, router: CellRouter) -> Column:
        """Return the first cell to search for a query that cannot start locally."""

        @arrow_udf("int")
        def route(points: pa.Array, labels: pa.Array) -> pa.Array:
            queries = Queries(
                to_matrix(points), None, labels.to_numpy() if self._is_foreign else None
            )
            return pa.array(router.first_cells(queries, self.count), pa.int32())

        return route("point", "label")

    def first_visit(
        self, task_table: pa.Table, router: CellRouter, starts_locally: np.ndarray
    ) -> pa.Table:
        """Return each query's neighbours in this cell, its radius, and the other cells in range."""
        cell, (query_table, point_table) = task_table["cell"][0].as_py(), _sides(
            task_table
        )
        if starts_locally[cell] and point_table["share_no"][0].as_py() == 0:
            local_queries = point_table.filter(
                point_table["label"].to_numpy() != self.idle_label
            )
            query_table = pa.concat_tables([query_table, local_queries])
        if not len(query_table):
            return pa.table({})
        queries, results = self._visit(query_table, point_table)
        rows, cells = router.reached_cells(queries)
        remote_indices = np.flatnonzero(cells != cell)
        remote_indices = remote_indices[np.argsort(rows[remote_indices], kind="stable")]
        remote_cells = _to_list_array(
            rows[remote_indices],
            pa.array(cells[remote_indices], pa.int32()),
            len(query_table),
        )
        results = (
            results.append_column("point", query_table["point"])
            .append_column("squared_radius", pa.array(queries.squared_radii))
            .append_column("further_cells", remote_cells)
        )
        if self._is_foreign:
            return results.filter(
                _is_non_empty(results, "neighbours")
                | _is_non_empty(results, "further_cells")
            )
        return results

    def further_visit(self, task_table: pa.Table) -> pa.Table:
        """Return the neighbours in this cell that lie within each incoming query's radius."""
        query_table, point_table = _sides(task_table)
        if not len(query_table):
            return pa.table({})
        _, results = self._visit(query_table, point_table)
        return results.filter(_is_non_empty(results, "neighbours"))

    def _visit(
        self, query_table: pa.Table, point_table: pa.Table
    ) -> tuple[Queries, pa.Table]:
        ids = point_table["id"].to_numpy()
        labels = point_table["label"].to_numpy()
        queries = Queries(
            to_matrix(query_table["point"]),
            query_table["squared_radius"].fill_null(self.radius**2).to_numpy().copy(),
            query_table["label"].to_numpy() if self._is_foreign else None,
        )
        points = to_matrix(point_table["point"])
        search = CellSearch(
            points, labels, self.metric, len(query_table), by_label=self._is_foreign
        )
        matches = search.nearest(queries, self.count)
        entries = pa.StructArray.from_arrays(
            [
                np.sqrt(matches.squared_distance),
                ids[matches.point],
                labels[matches.point],
            ],
            ["distance", "id", "label"],
        )
        neighbours = _to_list_array(matches.query, entries, len(query_table))
        return queries, query_table.select(["id", "label"]).append_column(
            "neighbours", neighbours
        )


def _sides(task_table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a task's input into its queries and its indexed points, the latter sorted by id."""
    share_no = task_table["share_no"]
    return task_table.filter(share_no.is_null()), task_table.filter(
        share_no.is_valid()
    ).sort_by("id")


def _to_list_array(
    parent_indices: np.ndarray, entries: pa.Array, length: int
) -> pa.ListArray:
    """Group entries into ``length`` lists. The entries must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(length + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)


def _is_non_empty(table: pa.Table, column: str) -> np.ndarray:
    return np.diff(table[column].combine_chunks().offsets) > 0
