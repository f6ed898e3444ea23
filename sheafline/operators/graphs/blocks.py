"""Per-block operations for the distributed shortest-path search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sheafline.operators.matrices import positions_by_key

_EDGE = np.dtype([("source", "i8"), ("target", "i8"), ("weight", "f8")])

# A listener is another block with edges into a node of this one. It needs that node's label updates.
_SUBSCRIPTION = np.dtype([("source", "i8"), ("listener", "i4")])

# A node's shortest path to a goal continues either at the ``next`` node in the same block or in
# the ``sender`` block that supplied the label. Both are -1 at the goal.
_LABEL = np.dtype([("cost", "f8"), ("hops", "i8"), ("next", "i4"), ("sender", "i4")])
_LABEL_UPDATE = np.dtype(
    [("node", "i8"), ("cost", "f8"), ("hops", "i8"), ("sender", "i4")]
)


def pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block's edges, sorted by target, and its listeners into a single row."""
    edges = rows.select(_EDGE.names).drop_null()
    edges = edges.sort_by([("target", "ascending"), ("source", "ascending")])
    listeners = rows.select(_SUBSCRIPTION.names).drop_null()
    return pa.table(
        {
            "task": rows["task"][:1],
            "edges": [np.rec.fromarrays(edges.columns, _EDGE).tobytes()],
            "listeners": [
                np.rec.fromarrays(listeners.columns, _SUBSCRIPTION).tobytes()
            ],
        }
    )


class Block:
    """One partition of the graph's edges, with nodes indexed locally from 0.

    Paths are compared by cost and then by hop count, so zero-weight edges cannot create a cycle.
    """

    def __init__(self, row: dict):
        edges = np.frombuffer(row["edges"], _EDGE)
        listeners = np.frombuffer(row["listeners"], _SUBSCRIPTION)
        endpoints = [edges["source"], edges["target"]]
        self._nodes, (self._source, self._target) = np.unique(
            endpoints, return_inverse=True
        )
        self._number = row["task"]
        self._weight = edges["weight"].copy()
        self._first_edge = np.searchsorted(
            self._target, np.arange(len(self._nodes) + 1)
        )
        self._watched = np.searchsorted(self._nodes, listeners["source"])
        self._listeners = listeners["listener"]

    def relax(
        self, goal: int, stored_labels: bytes | None, messages: list[dict]
    ) -> Iterator[dict]:
        """Apply incoming label updates for a goal and relax edges until convergence.

        Yields the block's new ``labels``, followed by updates (``offers``) for other blocks.
        """
        if not messages:
            yield {"task": self._number, "goal": goal, "labels": stored_labels}
            return
        labels = self._labels(stored_labels)
        seed_update = np.array([(goal, 0, 0, -1)], _LABEL_UPDATE).tobytes()
        updates = np.frombuffer(
            b"".join(sorted(row["offers"] or seed_update for row in messages)),
            _LABEL_UPDATE,
        )
        nodes = np.searchsorted(self._nodes, updates["node"])
        costs, hops = updates["cost"], updates["hops"]
        changed = _relax_labels(labels, nodes, costs, hops, "sender", updates["sender"])
        is_updated = np.zeros(len(labels), bool)
        while len(
            edges := _concat_ranges(
                self._first_edge[changed], self._first_edge[changed + 1]
            )
        ):
            targets = self._target[edges]
            costs = labels["cost"][targets] + self._weight[edges]
            hops = labels["hops"][targets] + 1
            changed = _relax_labels(
                labels, self._source[edges], costs, hops, "next", targets
            )
            is_updated[changed] = True
        yield {"task": self._number, "goal": goal, "labels": labels.tobytes()}
        to_notify = np.flatnonzero(is_updated[self._watched])
        for listener, indices in positions_by_key(self._listeners[to_notify]):
            node_idx = self._watched[to_notify[indices]]
            outgoing = np.full(len(node_idx), self._number, _LABEL_UPDATE)
            outgoing["node"], outgoing[["cost", "hops"]] = (
                self._nodes[node_idx],
                labels[["cost", "hops"]][node_idx],
            )
            yield {"task": int(listener), "goal": goal, "offers": outgoing.tobytes()}

    def follow(
        self, goal: int, stored_labels: bytes | None, cursors: list[dict]
    ) -> Iterator[dict]:
        """Advance each path cursor through this block and yield a segment routed to its next block.

        Cursors that cannot reach the goal are dropped.
        """
        labels = self._labels(stored_labels)
        successors = labels["next"]
        for cursor in cursors:
            node_idx = np.searchsorted(self._nodes, cursor["node"])
            visited = []
            if (cost := float(labels["cost"][node_idx])) == np.inf:
                continue
            while successors[node_idx] >= 0:
                visited.append(node_idx := successors[node_idx])
            yield cursor | {
                "task": int(labels["sender"][node_idx]),
                "node": int(self._nodes[node_idx]),
                "leg": cursor["leg"] + 1,
                "cost": cost,
                "passed": self._nodes[visited].tolist(),
            }

    def _labels(self, stored_labels: bytes | None) -> np.ndarray:
        if stored_labels is None:
            return np.full(len(self._nodes), np.array((np.inf, 0, -1, -1), _LABEL))
        return np.frombuffer(stored_labels, _LABEL).copy()


def _relax_labels(
    labels, nodes, costs, hops, pointer_field: str, targets
) -> np.ndarray:
    """Apply each node's best candidate path if it improves the label; return the updated nodes."""
    old_costs = labels["cost"][nodes]
    improved = np.flatnonzero(
        (costs < old_costs) | ((costs == old_costs) & (hops < labels["hops"][nodes]))
    )
    improved = improved[np.lexsort((hops[improved], costs[improved]))]
    changed, first_idx = np.unique(nodes[improved], return_index=True)
    best = improved[first_idx]
    labels["next"][changed] = labels["sender"][changed] = -1
    labels["cost"][changed], labels["hops"][changed] = costs[best], hops[best]
    labels[pointer_field][changed] = targets[best]
    return changed


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    lengths = stops - starts
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)
