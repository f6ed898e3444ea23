"""Compute local outlier factors (LOF, Breunig et al. 2000), partitioned by cell.

Most of a point's neighbours lie in the same cell. Those links stay packed with the cell, and only
cross-cell links are exchanged, as a request to the neighbour's cell followed by a response.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheafline.operators.matrices import (
    coalesce_batches,
    positions_by_key,
    slices,
    to_matrix,
    unpack,
)
from sheafline.operators.neighbours.cell_search import CellSearch, Matches
from sheafline.operators.neighbours.cells import CellRouter, CellTree, Queries
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.pieces import (
    ANSWERS,
    CELL_POINTS,
    IDS,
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
from sheafline.sources.storage import LARGE_ROW_PARQUET_OPTIONS, scratch_table

_FACTORS_SCHEMA = "id bigint, outlier_factor double"

# Ties go to the lower id, so only a point's first duplicates can be neighbours. The rest are excess.
_EXCESS_DUPLICATES = ANSWERS + 1

# Sentinel in a point's links for a neighbour in another cell.
_REMOTE_LINK = -1

# Keeps the density of a group of identical points finite.
_MIN_REACHABILITY = 1e-10


def indexed_outlier_factors(index: NeighbourIndex, count: int) -> DataFrame:
    """Compute the ``outlier_factor`` of each indexed ``id``. Points need not be deduplicated."""
    metric = index.metric
    num_cells = len(index.contents.size)
    count = min(count, index.size - 1)
    if count < 1:
        return index.points.selectExpr("id", "1D AS outlier_factor")
    router = CellRouter(index.tree, index.contents, metric)
    map_cells = partial(for_each_cell, num_cells)

    routed_df = index.points.select("id", "point").mapInArrow(
        partial(_route_to_cells, index.tree, count), PIECE_SCHEMA
    )
    local_df = map_cells(partial(_search_local_cell, router, metric, count), routed_df)
    local_df = scratch_table(local_df, **LARGE_ROW_PARQUET_OPTIONS)
    requests_df = filter_by_kind(local_df, QUESTIONS).mapInArrow(
        partial(_route_remote_queries, router), PIECE_SCHEMA
    )
    remote_df = map_cells(
        partial(_find_remote_candidates, metric, count),
        filter_by_kind(local_df, IDS, POINTS).union(requests_df),
    )
    candidates_df = filter_by_kind(local_df, IDS, POINTS, LINKS).union(remote_df)
    graph_df = scratch_table(
        map_cells(partial(_merge_nearest_neighbours, metric), candidates_df),
        **LARGE_ROW_PARQUET_OPTIONS
    )

    reachability_df = map_cells(
        partial(_send_neighbour_values, True),
        filter_by_kind(graph_df, VALUES, QUESTIONS),
    )
    reachability_df = reachability_df.union(filter_by_kind(local_df, POINTS)).union(
        filter_by_kind(graph_df, LINKS, VALUES)
    )
    densities_df = scratch_table(
        map_cells(partial(_compute_densities, metric), reachability_df),
        **LARGE_ROW_PARQUET_OPTIONS
    )

    lof_input_df = map_cells(
        partial(_send_neighbour_values, False),
        densities_df.union(filter_by_kind(graph_df, QUESTIONS)),
    )
    lof_input_df = (
        lof_input_df.union(filter_by_kind(local_df, IDS))
        .union(filter_by_kind(graph_df, LINKS))
        .union(densities_df)
    )
    excess_df = filter_by_kind(local_df, _EXCESS_DUPLICATES).mapInArrow(
        _score_excess_duplicates, _FACTORS_SCHEMA
    )
    return map_cells(_compute_outlier_factors, lof_input_df, _FACTORS_SCHEMA).union(
        excess_df
    )


def _route_to_cells(tree: CellTree, count: int, batches: Batches) -> Batches:
    """Route points to their cells. For excess duplicates, send only ids, to an arbitrary cell."""
    for batch in coalesce_batches(batches):
        records = as_records(id=batch["id"].to_numpy(), point=to_matrix(batch["point"]))
        records, excess_ids = _split_excess_duplicates(records, count)
        for cell, positions in positions_by_key(tree.locate(records["point"])):
            yield make_piece(cell, POINTS, 0, records[positions])
        if len(excess_ids):
            yield make_piece(
                excess_ids[0] % len(tree.leaves), _EXCESS_DUPLICATES, 0, excess_ids
            )


def _split_excess_duplicates(
    records: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records that can be neighbours, sorted by id, and the ids of excess duplicates."""
    records = records[np.argsort(records["id"])]
    hashes = (records["point"] + 0.0).view(np.uint64).sum(axis=1)
    _, buckets, bucket_sizes = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    rows = np.flatnonzero(bucket_sizes[buckets] > count + 1)
    rows = rows[np.lexsort(records["point"][rows].T)]
    later = rows[count + 1 :]
    earlier = rows[: -count - 1]
    excess_rows = later[
        (records["point"][later] == records["point"][earlier]).all(axis=1)
    ]
    return np.delete(records, excess_rows), records["id"][excess_rows]


def _score_excess_duplicates(pieces: Batches) -> Batches:
    """Score excess duplicates as 1, since all their neighbours are duplicates of equal density."""
    for ids in unpack(pieces):
        yield pa.record_batch({"id": ids, "outlier_factor": np.ones(len(ids))})


def _search_local_cell(
    router: CellRouter,
    metric: Metric,
    count: int,
    cell: int,
    own: LocalArrays,
    arrivals: IncomingArrays,
) -> Batches:
    """Find each point's local neighbours, and emit a request if its radius reaches other cells."""
    for excess_ids in coalesce_incoming(arrivals):
        yield make_piece(cell, _EXCESS_DUPLICATES, 0, excess_ids)
    if POINTS not in own:
        return
    records, excess_ids = _split_excess_duplicates(own.pop(POINTS), count)
    yield make_piece(cell, _EXCESS_DUPLICATES, 0, excess_ids)
    points = records["point"].copy()
    search = CellSearch(points, np.zeros(len(points), int), metric, len(points))
    order = search.by_patch()
    ranks = np.argsort(order)
    for run, rows in enumerate(slices(order, RUN_POINTS)):
        queries = Queries(points[rows], np.full(len(rows), np.inf))
        neighbours = search.nearest(queries, count + 1).point.reshape(len(rows), -1)
        neighbour_ranks = np.where(
            neighbours == rows[:, None], _REMOTE_LINK, ranks[neighbours]
        )
        neighbour_ranks[(neighbour_ranks != _REMOTE_LINK).all(axis=1), -1] = (
            _REMOTE_LINK
        )
        links = np.full((len(rows), count), _REMOTE_LINK)
        links[:, : neighbours.shape[1] - 1] = np.sort(neighbour_ranks)[:, 1:]
        yield make_piece(cell, IDS, run, records["id"][rows])
        yield make_piece(cell, POINTS, run, queries.points)
        yield make_piece(cell, LINKS, run, _delta_encode_links(links))
        query_rows, cells = router.reached_cells(queries)
        query_rows = np.unique(query_rows[cells != cell])
        query_points, squared_radii, _ = queries.take(query_rows)
        requests = as_records(
            sender=point_addresses(cell, run, query_rows),
            point=query_points,
            squared=squared_radii,
        )
        yield make_piece(cell, QUESTIONS, run, requests)


def _route_remote_queries(router: CellRouter, pieces: Batches) -> Batches:
    """Fan out each request, which is stored once, to every other cell within its radius."""
    for requests in unpack(pieces):
        rows, cells = router.reached_cells(
            Queries(requests["point"].copy(), requests["squared"])
        )
        is_remote = cells != requests["sender"][rows] // CELL_POINTS
        fields = {
            name: requests[name][rows[is_remote]] for name in requests.dtype.names
        }
        yield from route_records(QUESTIONS, to=cells[is_remote] * CELL_POINTS, **fields)


def _find_remote_candidates(
    metric: Metric, count: int, cell: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Offer the points of other cells their nearest neighbours here."""
    id_order = np.argsort(own[IDS])
    search = CellSearch(
        own[POINTS][id_order], np.zeros_like(id_order), metric, len(id_order)
    )
    for requests in coalesce_incoming(arrivals):
        matches = search.nearest(
            Queries(requests["point"].copy(), requests["squared"].copy()), count
        )
        yield from route_records(
            ANSWERS,
            to=requests["sender"][matches.query],
            sender=point_addresses(cell, 0, id_order[matches.point]),
            id=own[IDS][id_order[matches.point]],
            squared=matches.squared_distance,
        )


def _merge_nearest_neighbours(
    metric: Metric, cell: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Keep each point's nearest local or remote candidates; emit its k-distance as ``VALUES``."""
    for run, rows, links, remote_candidates in _iter_runs(own, arrivals):
        squared_distances = _squared_lengths(metric, own[POINTS], rows, links)
        if remote_candidates is not None:
            merge_rows, query_indices = np.unique(
                remote_candidates["to"] % RUN_POINTS, return_inverse=True
            )
            local_links = links[merge_rows].ravel()
            count = links.shape[1]
            candidates = Matches(
                np.append(np.repeat(np.arange(len(merge_rows)), count), query_indices),
                np.append(own[IDS][local_links], remote_candidates["id"]),
                np.append(squared_distances[merge_rows], remote_candidates["squared"]),
            )
            sizes = np.bincount(candidates.query)
            top_k = candidates.ranking()[
                (np.cumsum(sizes) - sizes)[:, None] + np.arange(count)
            ]
            squared_distances[merge_rows] = candidates.squared_distance[top_k]
            links[merge_rows] = np.append(
                local_links, np.full(len(remote_candidates), _REMOTE_LINK)
            )[top_k]
            selected = remote_candidates[
                top_k[top_k >= len(local_links)] - len(local_links)
            ]
            yield from route_records(
                QUESTIONS,
                to=selected["sender"],
                sender=selected["to"],
                squared=selected["squared"],
            )
        yield make_piece(cell, LINKS, run, _delta_encode_links(links))
        yield make_piece(cell, VALUES, run, np.sqrt(squared_distances.max(axis=1)))


def _send_neighbour_values(
    as_reach: bool, _: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Send the requested neighbour values to points in other cells.

    With ``as_reach``, send the reachability distance: the greater of the value and the distance.
    """
    for requests in coalesce_incoming(arrivals):
        values = own[VALUES][requests["to"] % CELL_POINTS]
        if as_reach:
            values = np.maximum(values, np.sqrt(requests["squared"]))
        yield from route_records(ANSWERS, to=requests["sender"], value=values)


def _compute_densities(
    metric: Metric, cell: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Compute local reachability densities from the k-distances in ``VALUES``."""
    for run, rows, links, responses in _iter_runs(own, arrivals):
        distances = np.sqrt(_squared_lengths(metric, own[POINTS], rows, links))
        mean_reachability = _neighbour_means(
            np.maximum(distances, own[VALUES][links]), links, responses
        )
        yield make_piece(cell, VALUES, run, 1 / (mean_reachability + _MIN_REACHABILITY))


def _compute_outlier_factors(
    _: int, own: LocalArrays, arrivals: IncomingArrays
) -> Batches:
    """Compute outlier factors from the densities in ``VALUES``."""
    for _, rows, links, responses in _iter_runs(own, arrivals):
        factors = (
            _neighbour_means(own[VALUES][links], links, responses) / own[VALUES][rows]
        )
        yield pa.record_batch({"id": own[IDS][rows], "outlier_factor": factors})


def _neighbour_means(
    values: np.ndarray, links: np.ndarray, responses: np.ndarray | None
) -> np.ndarray:
    """Average each point's neighbour values. Sorting makes rounding independent of partitioning."""
    if responses is not None:
        values[links == _REMOTE_LINK] = responses["value"][np.argsort(responses["to"])]
    return np.sort(values).mean(axis=1)


def _squared_lengths(
    metric: Metric, points: np.ndarray, rows: slice, links: np.ndarray
) -> np.ndarray:
    """Return the squared link distances of the given rows, with infinity for remote links."""
    lengths = [
        metric.between(points[rows], points.take(neighbours, axis=0))
        for neighbours in links.T
    ]
    return np.where(links == _REMOTE_LINK, np.inf, np.column_stack(lengths))


def _delta_encode_links(links: np.ndarray) -> np.ndarray:
    """Delta-encode each point's sorted links. The deltas are small and compress well."""
    return np.diff(np.sort(links), prepend=_REMOTE_LINK).astype(np.int32)


def _iter_runs(
    own: LocalArrays, arrivals: IncomingArrays
) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray | None]]:
    """Yield the number, row slice, decoded links and incoming records of each run in the cell."""
    by_run = itertools.groupby(arrivals, lambda item: item[0])
    next_run, pieces = next(by_run, (None, ()))
    for run, deltas in enumerate(slices(own[LINKS], RUN_POINTS)):
        incoming = None
        rows = slice(run * RUN_POINTS, (run + 1) * RUN_POINTS)
        if run == next_run:
            incoming = np.concatenate([array for _, array in pieces])
            next_run, pieces = next(by_run, (None, ()))
        yield run, rows, np.cumsum(deltas, axis=1) + _REMOTE_LINK, incoming
