"""Isolation forest (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from sheafline.operators.bounded import require_rows, repartition_across_cores
from sheafline.operators.matrices import apply_to_points, slices, to_matrix
from sheafline.operators.sampling import SEED

SAMPLES_PER_TREE = 256
_MAX_DEPTH = 8

# Points are hashed into groups of at least this expected size, and each tree samples one group.
# The probability that a group has fewer than SAMPLES_PER_TREE points is about 1e-14.
_GROUP_POINTS = 400


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per row, where node k has children 2k and 2k + 1.

    ``cuts`` holds split thresholds for internal nodes and path lengths for the bottom level.
    """

    axes: np.ndarray
    cuts: np.ndarray
    points_per_tree: int

    def score(self, point: Column | str) -> Column:
        """Return an anomaly score between 0 and 1; higher means more easily isolated."""
        return apply_to_points(
            lambda p: np.concatenate([*map(self._scores, slices(p, 256))]), point
        )

    def _scores(self, points: np.ndarray) -> np.ndarray:
        path_lengths, by_axis = self._leaves
        leaf_masks = (
            bitsets.take(np.searchsorted(thresholds, values), axis=0)
            for (thresholds, bitsets), values in zip(
                by_axis, np.fmax(points.T, -np.inf)
            )
        )
        words = reduce(np.bitwise_and, leaf_masks)
        word_idx = np.flatnonzero(words != 0).reshape(len(points), -1)
        bit_idx = np.bitwise_count(words.take(word_idx) - 1)
        leaf_idx = (
            word_idx - np.arange(len(points))[:, None] * words.shape[1]
        ) * 32 + bit_idx
        expected_length = _average_path_length(self.points_per_tree) or 1.0
        return 2 ** (-path_lengths.take(leaf_idx).mean(axis=1) / expected_length)

    @cached_property
    def _leaves(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Leaf path lengths and, per axis, the split thresholds and a leaf bitset per interval.

        Each leaf is a box, so intersecting one bitset per axis finds a point's leaf in every tree.
        """
        shape = (*self.cuts.shape, self.axes.max() + 1)
        low = np.full(shape, -np.inf)
        high = np.full(shape, np.inf)
        for node in range(1, 1 << _MAX_DEPTH):
            is_split, threshold = (
                self.axes[:, [node]] == np.arange(shape[2]),
                self.cuts[:, [node]],
            )
            low[:, 2 * node], high[:, 2 * node + 1] = low[:, node], high[:, node]
            high[:, 2 * node] = np.minimum(
                high[:, node], np.where(is_split, threshold, np.inf)
            )
            low[:, 2 * node + 1] = np.maximum(
                low[:, node], np.where(is_split, threshold, -np.inf)
            )
        is_leaf = (low < high).all(axis=2) & (np.arange(shape[1]) >= 1 << _MAX_DEPTH)
        # Pad each tree to a 32-bit boundary with non-leaves: a point sets at most one bit per word.
        padding = -is_leaf.sum(axis=1, keepdims=True) % 32
        has_bit = is_leaf | (np.cumsum(~is_leaf, axis=1) <= padding)
        by_axis = []
        low[~is_leaf] = np.inf
        for lower, upper in zip(low[has_bit].T.copy(), high[has_bit].T.copy()):
            thresholds = np.unique(upper)
            leaf_masks = (
                (lower < threshold) & (threshold <= upper) for threshold in thresholds
            )
            bitsets = np.array(
                [np.packbits(mask, bitorder="little") for mask in leaf_masks]
            )
            by_axis.append((thresholds, bitsets.view("<u4")))
        return self.cuts[has_bit], by_axis


def fit_isolation_forest(
    points: DataFrame, point_count: int, trees: int
) -> IsolationForest:
    """Fit the trees in parallel, each on its own sample of the (``id``, ``point``) rows."""
    require_rows(point_count)
    n_groups = max(1, point_count // _GROUP_POINTS)
    samples = (
        points.selectExpr(
            "*", f"explode(sequence(0, {math.ceil(trees / n_groups) - 1})) AS deal"
        )
        .selectExpr(
            "*", f"deal * {n_groups}L + pmod(xxhash64(id, deal), {n_groups}) AS tree"
        )
        .filter(col("tree") < trees)
        .selectExpr("tree", "xxhash64(tree, id) AS draw", "point")
    )
    schema = "tree bigint, axes array<bigint>, cuts array<double>"
    fitted = (
        repartition_across_cores(samples, "tree")
        .groupBy("tree")
        .applyInArrow(_grow_tree, schema)
    )
    table = fitted.toArrow().sort_by("tree")
    return IsolationForest(
        to_matrix(table["axes"]),
        to_matrix(table["cuts"]),
        min(SAMPLES_PER_TREE, point_count),
    )


def _grow_tree(group: pa.Table) -> pa.Table:
    tree_id = group["tree"][0].as_py()
    random_values = np.random.default_rng([SEED, tree_id]).random((1 << _MAX_DEPTH, 2))
    axes = np.zeros(2 << _MAX_DEPTH, np.int64)
    thresholds = np.full(2 << _MAX_DEPTH, np.inf)
    stack = [(1, 0, to_matrix(group.sort_by("draw")["point"])[:SAMPLES_PER_TREE])]
    while stack:
        node, depth, points = stack.pop()
        varying_axes = (
            np.flatnonzero((points != points[:1]).any(axis=0))
            if depth < _MAX_DEPTH
            else ()
        )
        if not len(varying_axes):
            # Thresholds below an early leaf are infinite, so points reach its leftmost descendant.
            thresholds[node << (_MAX_DEPTH - depth)] = depth + _average_path_length(
                len(points)
            )
            continue
        axes[node] = varying_axes[int(random_values[node, 0] * len(varying_axes))]
        values = points[:, axes[node]]
        thresholds[node] = values.min() + random_values[node, 1] * np.ptp(values)
        stack.append((2 * node, depth + 1, points[values <= thresholds[node]]))
        stack.append((2 * node + 1, depth + 1, points[values > thresholds[node]]))
    return pa.table({"tree": [tree_id], "axes": [axes], "cuts": [thresholds]})


def _average_path_length(size: int) -> float:
    """Return the expected number of splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return max(0.0, size - 1.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
