"""Minimum spanning tree of the points in one cell, computed within a single task."""

import numpy as np

from sheafline.operators.graphs.components import min_component_ids
from sheafline.operators.neighbours.cell_search import CellSearch, Matches
from sheafline.operators.neighbours.cells import Queries
from sheafline.operators.neighbours.metric import Metric

# Number of nearest neighbours precomputed per point. Caching them avoids most later searches.
_NEIGHBOUR_LIST_SIZE = 8


def span(points: np.ndarray, metric: Metric) -> Matches:
    """Return the minimum spanning tree edges of points sorted by id, using Boruvka's algorithm.

    A point is queried again only if its cached neighbours are exhausted and it could still improve
    on its component's best known edge. The largest component is skipped; the others connect to it.
    """
    size = len(points)
    labels, edge_batches = np.arange(size), []
    search = CellSearch(points, labels, metric, size)
    cached = search.nearest(
        Queries(points, np.full(size, np.inf)), min(_NEIGHBOUR_LIST_SIZE, size)
    )
    lower_bounds = cached.squared_distance.reshape(size, -1)[:, -1].copy()
    while labels.any():
        cached = cached.take(labels[cached.query] != labels[cached.point])
        candidates = cached.take(np.diff(cached.query, prepend=-1) != 0)
        upper_bounds = np.full(size, np.inf)
        largest = np.bincount(labels).argmax()
        for endpoints in (candidates.query, candidates.point):
            np.minimum.at(upper_bounds, labels[endpoints], candidates.squared_distance)
        needs_search = (lower_bounds <= upper_bounds[labels]) & (labels != largest)
        needs_search[candidates.query] = False
        if len(rows := np.flatnonzero(needs_search)):
            queries = Queries(points[rows], upper_bounds[labels[rows]], labels[rows])
            matches = CellSearch(
                points, labels, metric, len(rows), by_label=True
            ).nearest(queries, 1)
            lower_bounds[rows] = np.maximum(lower_bounds[rows], queries.squared_radii)
            candidates = Matches.concatenate(
                [candidates, matches._replace(query=rows[matches.query])]
            )
        query_labels = labels[candidates.query]
        candidates = candidates.take(
            (query_labels != largest)
            & (candidates.squared_distance <= upper_bounds[query_labels])
        )
        edge_batches.append(
            candidates.take(shortest_per_label(candidates, labels[candidates.query]))
        )
        labels = min_component_ids(labels[np.stack(edge_batches[-1][:2])], size)[labels]
    edges = Matches.concatenate(edge_batches)
    left, right = np.sort(edges[:2], axis=0)
    _, unique_indices = np.unique(left * size + right, return_index=True)
    return Matches(left, right, edges.squared_distance).take(unique_indices)


def shortest_per_label(edges: Matches, labels: np.ndarray) -> np.ndarray:
    """Return the index of each label's shortest edge, breaking ties by lowest endpoint pair."""
    left, right = np.sort(edges[:2], axis=0)
    order = np.lexsort((right, left, edges.squared_distance, labels))
    return order[np.unique(labels[order], return_index=True)[1]]


def find_safe_components(tree: Matches, clearances: np.ndarray) -> np.ndarray:
    """Label the components connected by ``span`` edges guaranteed to be in the global tree.

    All other cells are modelled as one virtual vertex, connected to each point by an edge weighted
    with its squared clearance. An edge that remains in the spanning tree of this augmented graph
    cannot be replaced by shorter edges through other cells.
    """
    size = len(clearances)
    virtual_edges = Matches(np.arange(size), np.full(size, size), clearances)
    edges = Matches.concatenate([virtual_edges, tree])
    endpoints = np.stack(edges[:2])[
        :, np.argsort(edges.squared_distance, kind="stable")
    ]
    labels, mst_edges = np.arange(size + 1), []
    while num_edges := (
        endpoints := endpoints[:, labels[endpoints[0]] != labels[endpoints[1]]]
    ).shape[1]:
        shortest = np.full(size + 1, num_edges)
        for vertices in endpoints:
            np.minimum.at(shortest, labels[vertices], np.arange(num_edges))
        mst_edges.append(endpoints[:, shortest[shortest < num_edges]])
        labels = min_component_ids(labels[mst_edges[-1]], size + 1)[labels]
    mst_edges = np.hstack(mst_edges)
    return np.unique(
        min_component_ids(mst_edges[:, mst_edges[1] < size], size), return_inverse=True
    )[1]
