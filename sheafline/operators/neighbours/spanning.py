"""Compute the exact minimum spanning tree (MST) of indexed points, partitioned by cell.

Each cell builds its local MST once. No other link within the cell can be in the global MST, and
most local links are confirmed immediately; these connect the points into *groups*. Each group then
repeatedly merges with its nearest group under a common *label*. A label's shortest known link
bounds its search, so only points within that distance of another label in another cell are shuffled.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    explode,
    greatest,
    least,
    length,
    lit,
    sqrt,
    struct,
)

from sheafline.operators import bounded
from sheafline.operators.graphs.components import connected_components, relabel
from sheafline.operators.joins import Lookup
from sheafline.operators.matrices import (
    pack,
    pack_compressed,
    slices,
    to_matrix,
    unpack,
    unpack_value,
)
from sheafline.operators.neighbours.cell_search import CellSearch, Matches, label_sets
from sheafline.operators.neighbours.cell_spanning import (
    find_safe_components,
    shortest_per_label,
    span,
)
from sheafline.operators.neighbours.cells import (
    CellContents,
    CellRouter,
    CellTree,
    Queries,
)
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.pieces import (
    CELL_POINTS,
    LINKS,
    PIECE_SCHEMA,
    POINTS,
    QUESTIONS,
    RUN_POINTS,
    VALUES,
    IncomingArrays,
    Batches,
    LocalArrays,
    point_addresses,
    as_records,
    for_each_cell,
    filter_by_kind,
    make_piece,
    coalesce_incoming,
    route_records,
)
from sheafline.sources.storage import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize_with_metric,
    scratch_table,
)

# A link between two points labelled ``a`` and ``b``. Links are ordered by these columns.
_LINKS_SCHEMA = "squared double, left_id bigint, right_id bigint, a bigint, b bigint"

# Every task receives the bounding boxes of each cell's most frequent labels, so cap their number.
_BOXES_PER_CELL = 64
_MAX_BOXES = 50_000

# For a label with no known link, sample one in this many points to probe for one.
_PROBE_STRIDE = 64


def spanning_links(index: NeighbourIndex) -> DataFrame:
    """Return the MST links (``left_id < right_id``) and their ``distance``; lower ids win ties."""
    metric = index.metric
    num_cells = len(index.contents.size)
    router = CellRouter(index.tree, index.contents, metric)

    def build_local_mst(cell_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _build_local_spanning_tree(cell_table.sort_by("id"), router, metric)
        )

    points_by_cell = bounded.group_by_task(
        index.points.selectExpr("cell AS task", "id", "point"), num_cells
    )
    local_df = scratch_table(
        points_by_cell.applyInArrow(build_local_mst, PIECE_SCHEMA),
        **LARGE_ROW_PARQUET_OPTIONS,
    )
    local_links_df = filter_by_kind(local_df, LINKS).mapInArrow(
        _unpack_links, _LINKS_SCHEMA
    )
    links_df = local_links_df.filter("a = b").drop("a", "b")
    if np.count_nonzero(index.contents.size) > 1:
        links_df = links_df.union(
            _connect_components(
                local_df, local_links_df.filter("a != b"), num_cells, metric
            )
        )
    return links_df.select("left_id", "right_id", sqrt("squared").alias("distance"))


def _connect_components(
    local_df: DataFrame, known_links_df: DataFrame, num_cells: int, metric: Metric
) -> DataFrame:
    """Return the MST links between groups, chosen from known links and cross-cell searches."""
    points_df = filter_by_kind(local_df, POINTS)
    groups_df = filter_by_kind(local_df, VALUES)
    mst_dfs = []
    labels_df = groups_df.mapInArrow(
        _initial_labels, "task int, group bigint, label bigint"
    )
    known_links_df = scratch_table(known_links_df)
    bounds = Lookup.measured(_bounds(known_links_df))
    while True:
        states = _build_cell_states(
            groups_df, bounds.join(labels_df, ["label"], "group", "left"), num_cells
        )
        boxes = np.concatenate(
            [*unpack([states.table.selectExpr("boxes AS packed").toArrow()])]
        )
        if boxes["lowest_label"].min() == boxes["highest_label"].max():
            return reduce(DataFrame.union, mst_dfs).distinct()
        query_points_df = states.select("task", "packed AS state").join(
            points_df, ["task"], "run"
        )
        requests_df = query_points_df.mapInArrow(
            partial(_route_remote_queries, *_build_box_router(boxes, metric)),
            PIECE_SCHEMA,
        )
        search_input_df = points_df.union(states.table.select(points_df.columns)).union(
            requests_df
        )
        new_links_df = for_each_cell(
            num_cells,
            partial(_answer_remote_queries, metric),
            search_input_df,
            _LINKS_SCHEMA,
        )
        candidates_df = known_links_df.withColumn("is_old", lit(True))
        candidates_df = scratch_table(
            candidates_df.union(new_links_df.withColumn("is_old", lit(False)))
        )
        selected_df = scratch_table(_shortest_link_per_label(candidates_df))
        mst_dfs.append(selected_df.drop("a", "b"))
        components = connected_components(selected_df.select("a", "b"))
        known_links_df = relabel(
            relabel(candidates_df, "a", components, "left_id"),
            "b",
            components,
            "left_id",
        )
        known_links_df = scratch_table(
            _shortest_per_pair(known_links_df.drop("is_old"))
        )
        labels_df = states.table.selectExpr(
            "task", "posexplode(labels) AS (group, label)"
        )
        labels_df = relabel(labels_df, "label", components, "group")
        bounds = Lookup(_bounds(known_links_df), components.is_small)


def _bounds(links_df: DataFrame) -> DataFrame:
    endpoints_df = links_df.withColumn("label", explode(array("a", "b")))
    return endpoints_df.groupBy("label").agg(F.min("squared").alias("bound"))


def _shortest_link_per_label(links_df: DataFrame) -> DataFrame:
    """Return each label's shortest link.

    Labels with no previously known link are deferred, as they have only probed a sample of points.
    """
    endpoints_df = links_df.withColumn("label", explode(array("a", "b")))
    shortest_link = F.min(struct(*links_df.drop("is_old").columns)).alias("link")
    shortest_df = endpoints_df.groupBy("label").agg(
        shortest_link, bool_or("is_old").alias("has_searched")
    )
    return shortest_df.filter("has_searched").select("link.*")


def _shortest_per_pair(links_df: DataFrame) -> DataFrame:
    links_by_pair = links_df.filter("a != b").groupBy(
        least("a", "b"), greatest("a", "b")
    )
    return links_by_pair.agg(F.min(struct(*links_df.columns)).alias("link")).select(
        "link.*"
    )


def _build_local_spanning_tree(
    cell_table: pa.Table, router: CellRouter, metric: Metric
) -> Batches:
    """Yield a cell's points, its local MST links, and its groups' bounding boxes as ``VALUES``."""
    cell = cell_table["task"][0].as_py()
    ids = cell_table["id"].to_numpy()
    points = to_matrix(cell_table["point"])
    tree = span(points, metric)
    clearances = router.clearances(points, cell)
    groups = find_safe_components(tree, clearances)
    labels, (left, right, squared_distances) = point_addresses(cell, 0, groups), tree
    # Zero the low bits for better compression; the result is still a valid lower bound.
    clearances = (clearances.view(np.int64) & -(1 << 48)).view(np.float64)
    records = as_records(id=ids, point=points, group=groups, clearance=clearances)
    for run, run_records in enumerate(slices(records, RUN_POINTS)):
        yield make_piece(cell, POINTS, run, run_records)
    links = as_records(
        squared=squared_distances,
        left_id=ids[left],
        right_id=ids[right],
        a=labels[left],
        b=labels[right],
    )
    yield make_piece(cell, LINKS, 0, links)
    boxes = CellContents(np.ones_like(groups), points, points, labels, labels).merged(
        groups
    )
    yield make_piece(cell, VALUES, 0, as_records(**boxes._asdict()))


def _unpack_links(pieces: Batches) -> Batches:
    for links in unpack(pieces):
        yield pa.record_batch({name: links[name].copy() for name in links.dtype.names})


def _initial_labels(pieces: Batches) -> Batches:
    for boxes in unpack(pieces):
        labels = boxes["lowest_label"].copy()
        cells, groups = np.divmod(labels, CELL_POINTS)
        yield pa.record_batch(
            {"task": cells.astype(np.int32), "group": groups, "label": labels}
        )


def _build_cell_states(
    groups_df: DataFrame, labels_df: DataFrame, num_cells: int
) -> Lookup:
    """Build one piece per cell with its groups' labels and bounds, plus label bounding ``boxes``."""
    max_boxes = min(_BOXES_PER_CELL, max(1, _MAX_BOXES // num_cells))

    def build_state(group_table: pa.Table, label_table: pa.Table) -> pa.Table:
        cell = group_table["task"][0].as_py()
        label_table = label_table.sort_by("group")
        labels = label_table["label"].to_numpy()
        bounds = label_table["bound"].fill_null(np.inf).to_numpy()
        boxes = _to_cell_contents(next(unpack([group_table])))._replace(
            lowest_label=labels, highest_label=labels
        )
        set_ids = label_sets(np.repeat(labels, boxes.size), max_boxes)[
            np.cumsum(boxes.size) - 1
        ]
        boxes = as_records(
            **boxes.merged(set_ids)._asdict(), cell=np.full(set_ids.max() + 1, cell)
        )
        keys = {"task": np.int32(cell), "kind": VALUES, "run": 0, "labels": labels}
        state = pack_compressed(as_records(label=labels, bound=bounds), **keys)
        return pa.table(state.append_column("boxes", pack(boxes)["packed"]))

    cogrouped = bounded.group_by_task(groups_df, num_cells).cogroup(
        bounded.group_by_task(labels_df, num_cells)
    )
    states_df = cogrouped.applyInArrow(
        build_state, f"{PIECE_SCHEMA}, labels array<bigint>, boxes binary"
    )
    states_df, size_bytes = materialize_with_metric(states_df, F.sum(length("packed")))
    return Lookup(states_df, size_bytes <= bounded.BROADCAST_BYTES)


def _to_cell_contents(boxes: np.ndarray) -> CellContents:
    return CellContents(*(boxes[name] for name in CellContents._fields))


def _build_box_router(
    boxes: np.ndarray, metric: Metric
) -> tuple[CellRouter, np.ndarray]:
    """Return a router over the boxes and each box's cell. Boxes sharing a centre share a cell."""
    centres = (boxes["low"] + boxes["high"]) / 2
    tree = CellTree.grow(centres, Metric(metric.axes), 1)
    leaves = tree.locate(centres)
    cells = np.empty(len(tree.leaves), np.int64)
    cells[leaves] = boxes["cell"]
    return CellRouter(tree, _to_cell_contents(boxes).merged(leaves), metric), cells


def _route_remote_queries(
    router: CellRouter, box_cells: np.ndarray, runs: Batches
) -> Batches:
    """Route points to other cells that may hold a link shorter than their label's current bound."""
    for batch in runs:
        for cell, state, records in zip(
            batch["task"].to_pylist(), batch["state"], unpack([batch])
        ):
            state = unpack_value(state.as_py())[records["group"]]
            queries = Queries(records["point"], state["bound"], state["label"])
            probe_rows = np.flatnonzero(state["bound"] == np.inf)[::_PROBE_STRIDE]
            boundary_rows = np.flatnonzero(
                (records["clearance"] <= state["bound"]) & (state["bound"] < np.inf)
            )
            rows, boxes = router.reached_cells(queries.take(boundary_rows))
            rows = np.append(boundary_rows[rows], probe_rows)
            cells = box_cells[
                np.append(boxes, router.first_cells(queries.take(probe_rows), 1))
            ]
            cells, rows = np.divmod(
                np.unique((cells * len(records) + rows)[cells != cell]), len(records)
            )
            query_fields = queries.take(rows)._asdict()
            yield from route_records(
                QUESTIONS,
                to=cells * CELL_POINTS,
                id=records["id"][rows],
                **query_fields,
            )


def _answer_remote_queries(
    metric: Metric, _: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Find each requesting label's shortest link to a different label in this cell."""
    ids = own[POINTS]["id"]
    points = own[POINTS]["point"].copy()
    labels = own[VALUES]["label"][own[POINTS]["group"]]
    search = None
    for requests in coalesce_incoming(arrivals):
        search = search or CellSearch(
            points, labels, metric, len(requests), by_label=True
        )
        matches = search.nearest(
            Queries(*(requests[name].copy() for name in Queries._fields)), 1
        )
        matched_requests = requests[matches.query]
        squared_distances = matches.squared_distance
        left, right = np.sort([matched_requests["id"], ids[matches.point]], axis=0)
        links = {"squared": squared_distances, "left_id": left, "right_id": right}
        links |= {"a": matched_requests["labels"].copy(), "b": labels[matches.point]}
        shortest_rows = shortest_per_label(
            Matches(left, right, squared_distances), links["a"]
        )
        yield pa.record_batch(links).take(shortest_rows)
