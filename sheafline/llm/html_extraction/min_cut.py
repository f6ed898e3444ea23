"""Minimum-cost binary labelling of a graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the minimum cut's source side, choosing the smallest one on ties.

    A positive terminal capacity connects the source to the node; a negative one connects the node
    to the sink. ``edges`` are undirected ``(node, node, capacity)``. Flow is pushed along shortest
    augmenting paths. Nodes that cannot reach the sink never will again, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _search(start, excess, residual, source_side)
            if end is None:
                for node in predecessors:
                    source_side[node] = True
            else:
                _augment_path(start, end, predecessors, excess, residual)
    return source_side


def _search(
    start: int, excess, residual, source_side
) -> tuple[dict[int, int], int | None]:
    """Return the BFS predecessor map and the nearest node with residual sink capacity, if any."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _augment_path(start: int, end: int, predecessors, excess, residual) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
