"""In-memory training examples and per-tree bootstrap samples."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sheafline.models.trees.nodes import RowLocator, depths, tree_numbers
from sheafline.models.trees.splits import LEAF, SplitCandidates
from sheafline.operators.matrices import positions_by_key
from sheafline.operators.sampling import SEED

# Lookup table from 16 random bits to a row's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# The histograms of this many nodes fit in the CPU cache.
_NODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeSettings:
    """The number of trees and the stopping criteria for splitting.

    A node with fewer than ``min_split_rows`` rows stays a leaf. A single tree is trained on the
    full dataset; multiple trees are trained on bootstrap samples.
    """

    trees: int
    max_depth: int
    min_split_rows: int

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that meet the depth and size criteria for splitting."""
        return (depths(nodes["key"]) < self.max_depth) & (
            nodes["weight"] >= self.min_split_rows
        )

    def draws(self, seeds: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's bootstrap count for a tree.

        Counts are hashed from the row seed and tree number, so they are the same in every pass.
        """
        if self.trees == 1:
            return np.ones(len(seeds), np.uint8)
        mult1, mult2 = (
            np.random.default_rng([SEED, tree]).integers(2**64, size=2, dtype="u8") | 1
        )
        hashes = seeds * mult1
        return _POISSON_LOOKUP[((hashes ^ (hashes >> 32)) * mult2 >> 48).view(np.int64)]


class Resample(NamedTuple):
    """One tree's bootstrap sample within a subset of its nodes, with one array column per row."""

    keys: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray
    amounts: np.ndarray

    def histograms(self, candidates: SplitCandidates) -> np.ndarray:
        """Sum both ``amounts`` (weight and weighted target) per node and slot."""
        starts = candidates.column_starts.tolist()
        node_count = len(self.keys)
        sums = np.empty((2, node_count, starts[-1]))
        # Pack both amounts into a complex number to accumulate them in a single operation.
        amounts = np.empty(len(self.nodes), complex)
        amounts.real, amounts.imag = self.amounts
        offsets_by_width = {
            width: self.nodes * width for width in set(np.diff(starts).tolist())
        }
        for slots, start, stop in zip(self.slots, starts, starts[1:]):
            histogram = np.zeros(start + node_count * (stop - start), complex)
            np.add.at(histogram, offsets_by_width[stop - start] + slots, amounts)
            histogram = histogram[start:].reshape(node_count, -1)
            sums[0, :, start:stop], sums[1, :, start:stop] = (
                histogram.real,
                histogram.imag,
            )
        return sums

    def grow(
        self, candidates: SplitCandidates, settings: TreeSettings
    ) -> Iterator[np.ndarray]:
        """Split the nodes and their descendants level by level. Requires all of their rows.

        A node that is split appears first as a leaf, and again later with its split.
        """
        stack = [self]
        while stack:
            level = stack.pop()
            if len(level.keys) > _NODE_BATCH_SIZE:
                stack += level._halves()
            elif len(level.keys):
                parents, children = candidates.best_splits(
                    level.keys, level.histograms(candidates)
                )
                can_split = settings.may_split(children)
                yield from (parents, children)
                next_level = level._descend(
                    candidates, parents["slot"], children["key"], can_split
                )
                stack.append(next_level)

    def _halves(self) -> Iterator["Resample"]:
        mid = len(self.keys) // 2
        for offset, keys in ((0, self.keys[:mid]), (mid, self.keys[mid:])):
            rows = np.flatnonzero((self.nodes >= mid) == bool(offset))
            nodes, slots, amounts = (array.take(rows, axis=-1) for array in self[1:])
            yield Resample(keys, nodes - offset, slots, amounts)

    def _descend(
        self,
        candidates: SplitCandidates,
        splits: np.ndarray,
        keys: np.ndarray,
        can_split: np.ndarray,
    ) -> "Resample":
        """Route rows to the child nodes in ``keys``, keeping only rows in splittable children."""
        row_count = len(self.nodes)
        column_starts = (candidates.slot_columns[splits] * row_count).take(self.nodes)
        row_slots = self.slots.take(column_starts + np.arange(row_count))
        branches = 2 * self.nodes + candidates.goes_right(
            row_slots, splits.take(self.nodes)
        )
        children = np.flatnonzero(np.repeat(splits != LEAF, 2))
        # A node with a single row cannot be split, regardless of that row's bootstrap count.
        can_split = can_split & (
            np.bincount(branches, minlength=2 * len(splits))[children] > 1
        )
        branch_to_node = np.full(2 * len(splits), -1)
        branch_to_node[children[can_split]] = np.arange(can_split.sum())
        nodes = branch_to_node.take(branches)
        rows = np.flatnonzero(nodes >= 0)
        if len(rows) == row_count:
            return self._replace(keys=keys[can_split], nodes=nodes)
        filtered = (
            array.take(rows, axis=-1) for array in (nodes, self.slots, self.amounts)
        )
        return Resample(keys[can_split], *filtered)


def to_examples(points: np.ndarray, candidates: SplitCandidates) -> np.ndarray:
    """Convert points, whose last two columns are the target and seed, to compact records."""
    slots = candidates.slots(points)
    dtype = [("slots", "i2", slots.shape[1:]), ("target", "f8"), ("seed", "u8")]
    examples = np.empty(len(points), dtype)
    examples["slots"], examples["target"], examples["seed"] = (
        slots,
        points[:, -2],
        points[:, -1],
    )
    return examples


class ExampleSelector(RowLocator):
    """Selects the examples in given nodes and builds each tree's bootstrap sample from them."""

    def __init__(self, examples: np.ndarray, candidates: SplitCandidates):
        super().__init__(examples["slots"], candidates)
        self._examples = examples

    def resamples(
        self, keys: np.ndarray, paths: np.ndarray, settings: TreeSettings
    ) -> Iterator[Resample]:
        """Yield each tree's bootstrap sample of the examples in the given nodes, if non-empty."""
        for tree, indices in positions_by_key(tree_numbers(keys)):
            node_rows = [self.positions(path) for path in paths[indices, None]]
            nodes = np.repeat(np.arange(len(indices)), [*map(len, node_rows)])
            rows = np.hstack(node_rows)
            counts = settings.draws(self._examples["seed"][rows], tree)
            if not len(in_bag := np.flatnonzero(counts)):
                continue
            sample = self._examples.take(rows.take(in_bag))
            weights = counts.take(in_bag)
            amounts = np.stack([weights, weights * sample["target"]])
            yield Resample(
                keys[indices], nodes.take(in_bag), sample["slots"].T.copy(), amounts
            )
