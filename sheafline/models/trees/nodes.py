"""Array-based tree nodes and vectorised tree traversal within a task."""

import math
from functools import reduce

import numpy as np

from sheafline.models.trees.splits import LEAF, SplitCandidates
from sheafline.operators.matrices import slices

# Tree t has the root key FIRST_ROOT + t, so node keys are unique across trees and depths.
FIRST_ROOT = 1 << 12

# Traverse trees in small batches so that their nodes stay in the CPU cache.
_TREE_BATCH_SIZE = 8
_ROW_BATCH_SIZE = 16_384


def depths(keys: np.ndarray) -> np.ndarray:
    """Return the depth of each node key. Roots have depth 0."""
    return np.frexp(keys // FIRST_ROOT)[1] - 1


def tree_numbers(keys: np.ndarray) -> np.ndarray:
    """Return the index of the tree that each node key belongs to."""
    return (keys >> depths(keys)) - FIRST_ROOT


def merged(*node_arrays: np.ndarray) -> np.ndarray:
    """Merge node arrays and sort by key, keeping the last occurrence of each duplicate key."""
    newest_first = np.concatenate(node_arrays)[::-1]
    return newest_first.take(np.unique(newest_first["key"], return_index=True)[1])


def paths_to(nodes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's decision path, with branches encoded as 2 * slot, plus 1 for right.

    Paths are padded with -1 to the same length.
    """
    node_keys = nodes["key"].copy()
    branches = [np.full(len(keys), -1)]
    while (has_parent := keys >= 2 * FIRST_ROOT).any():
        parent_slots = nodes["slot"][np.searchsorted(node_keys, keys // 2)]
        branches.append(np.where(has_parent, 2 * parent_slots + keys % 2, -1))
        keys = keys // 2
    return np.column_stack(branches).astype(np.int16)


def depth_first_order(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort disjoint nodes by tree, then in depth-first order."""
    node_depths = depths(keys)
    return np.argsort(keys << (node_depths.max(initial=0) - node_depths))


class RowLocator:
    """Bitmap index for finding the rows that reach given nodes.

    Each branch of a split is a bitmap over the rows, and a node is the intersection of the bitmaps
    on its path. This is far cheaper than traversing every tree for every row.
    """

    def __init__(self, slots: np.ndarray, candidates: SplitCandidates):
        self._columns = slots.T.copy()
        self._candidates = candidates
        self._sides = {-1: np.packbits(np.ones(len(slots), bool))}

    def positions(self, paths: np.ndarray) -> np.ndarray:
        """Return the indices of the rows that match any of the given ``paths_to`` paths."""
        bitmaps = (
            reduce(np.bitwise_and, map(self._side, set(path)))
            for path in paths.tolist()
        )
        combined = reduce(np.bitwise_or, bitmaps)
        byte_indices = np.flatnonzero(combined != 0)
        bit_indices = np.flatnonzero(
            np.unpackbits(combined.take(byte_indices)).view(bool)
        )
        return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7

    def _side(self, branch: int) -> np.ndarray:
        if branch not in self._sides:
            slot, is_right = divmod(branch, 2)
            column = self._columns[self._candidates.slot_columns[slot]]
            right_mask = self._candidates.goes_right(column, np.full_like(column, slot))
            self._sides[branch] = np.packbits(right_mask if is_right else ~right_mask)
        return self._sides[branch]


class ForestScorer:
    """Scores rows against a subset of a forest's nodes, up to a maximum depth.

    Node means are stored as fixed-point integers, so their sum across trees does not depend on
    summation order.
    """

    NODE_BYTES = 14

    def __init__(
        self, nodes: np.ndarray, candidates: SplitCandidates, trees: int, max_depth: int
    ):
        keys = nodes["key"].copy()
        node_depths = depths(nodes["key"])
        is_leaf = (nodes["slot"] == LEAF) | (node_depths >= max_depth)
        self._candidates, self._trees = candidates, trees
        self._steps = int(min(max_depth, node_depths[-1]) - node_depths[0])
        self._slot = np.where(is_leaf, LEAF, nodes["slot"])
        left = np.where(is_leaf, np.arange(len(keys)), np.searchsorted(keys, 2 * keys))
        self._left = left.astype(np.int32)
        self._unit = 2.0 ** (
            math.frexp(trees * max(map(abs, candidates.target_range)))[1] - 62
        )
        self.units = np.rint(nodes["mean"] / self._unit).astype(np.int64)

    def descend(self, slots: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the terminal nodes reached from the start ``nodes`` (one column per input row)."""
        # Evaluate every candidate split once per row. Column 0 is for leaves and never goes right.
        columns = self._candidates.slot_columns
        split_slots = np.arange(len(columns), dtype=np.int16)
        decisions = np.zeros((len(slots), len(columns) + 1), bool)
        decisions[:, 1:] = self._candidates.goes_right(slots[:, columns], split_slots)
        row_offsets = np.arange(len(slots)) * decisions.shape[1] - LEAF
        nodes = nodes.copy()
        for start in range(0, len(nodes), _TREE_BATCH_SIZE):
            node_batch = nodes[start : start + _TREE_BATCH_SIZE]
            for _ in range(self._steps):
                right_mask = decisions.take(self._slot.take(node_batch) + row_offsets)
                np.add(self._left.take(node_batch), right_mask, out=node_batch)
        return nodes

    def follow(
        self, slots: np.ndarray, row_indices: np.ndarray, start_node: int
    ) -> np.ndarray:
        """Return the terminal node that each selected row reaches from ``start_node``."""
        columns = self._candidates.slot_columns.take(self._slot)
        # Every row goes right at a leaf, so subtract 1 to make leaves loop back to themselves.
        left = (self._left - (self._slot == LEAF)).astype(np.intp)
        nodes = np.full(len(row_indices), start_node)
        offsets = row_indices * slots.shape[1]
        for batch, starts in zip(
            slices(nodes, _ROW_BATCH_SIZE), slices(offsets, _ROW_BATCH_SIZE)
        ):
            idx = batch
            for _ in range(self._steps):
                row_slots = slots.take(columns.take(idx) + starts)
                idx = left.take(idx) + self._candidates.goes_right(
                    row_slots, self._slot.take(idx)
                )
            batch[:] = idx
        return nodes

    def ends(self) -> np.ndarray:
        """Return the indices of the terminal nodes reachable from the roots."""
        frontier = np.arange(self._trees)
        terminal_nodes = []
        while len(frontier):
            is_leaf = self._slot[frontier] == LEAF
            terminal_nodes.append(frontier[is_leaf])
            frontier = (self._left[frontier[~is_leaf], None] + [0, 1]).ravel()
        return np.concatenate(terminal_nodes)

    def stripped(self, nodes: np.ndarray) -> np.ndarray:
        """Copy the ``nodes`` this scorer was built from, zeroing values not needed for scoring."""
        stripped_nodes = np.zeros_like(nodes)
        stripped_nodes["key"], stripped_nodes["slot"] = nodes["key"], self._slot
        stripped_nodes["mean"] = np.where(self._slot == LEAF, nodes["mean"], 0)
        return stripped_nodes

    def from_roots(self, slots: np.ndarray) -> np.ndarray:
        """Run ``descend`` from the root of every tree."""
        return self.descend(
            slots, np.repeat(np.arange(self._trees)[:, None], len(slots), axis=1)
        )

    def mean(self, total_units: np.ndarray) -> np.ndarray:
        """Convert the sum of the trees' fixed-point ``units`` to the forest's prediction."""
        # Clip because rounding error can push the average outside the target range.
        return (total_units * self._unit / self._trees).clip(
            *self._candidates.target_range
        )

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Predict the target for each point. The scorer must hold the entire forest."""
        leaves = self.from_roots(self._candidates.slots(points))
        return self.mean(self.units.take(leaves).sum(axis=0))
