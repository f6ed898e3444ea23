"""Split candidates and histogram-based split selection for decision trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from sheafline.operators.encoding import Category, fit_categories
from sheafline.session import run_concurrently

_BINS = 64

# A split's gain must exceed this fraction of the node's squared sum; less is rounding noise.
_MIN_GAIN = 1e-20

LEAF = -1

# Node k has children 2k and 2k + 1. ``gain`` is the reduction in squared error from its split.
NODE = np.dtype(
    [("key", "i8"), ("slot", "i2"), ("gain", "f4"), ("weight", "f4"), ("mean", "f8")]
)


@dataclass(frozen=True)
class SplitCandidates:
    """Candidate splits, indexed by *slot*: one per numeric quantile bin or categorical level.

    Each row maps to one slot per column. A numeric split sends rows left if they are in that bin
    or a lower one. A categorical split sends only that level left, which is equivalent to
    splitting on its one-hot indicator.
    """

    numbers: tuple[str, ...]
    bin_tops: np.ndarray
    categories: tuple[Category, ...]
    target: str
    target_mean: float
    target_range: tuple[float, ...]
    row_count: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        target: str,
    ) -> "SplitCandidates":
        """Fit quantile bins and categorical levels on training data with no missing values."""
        probabilities = ", ".join(f"{i / _BINS}D" for i in range(1, _BINS))
        quantile_exprs = [
            f"approx_percentile(double(`{name}`), array({probabilities}), 1000)"
            for name in numeric_cols
        ]
        target_exprs = [f"{agg}(`{target}`)" for agg in ("count", "avg", "min", "max")]
        (count, mean, low, high, *edges), categories = run_concurrently(
            df.sparkSession,
            df.selectExpr(*target_exprs, *quantile_exprs).first,
            lambda: fit_categories(df, categorical_cols),
        )
        return cls(
            tuple(numeric_cols),
            np.array(edges),
            categories,
            target,
            mean,
            (low, high),
            count,
        )

    @property
    def feature_names(self) -> list[str]:
        """The numeric column names, followed by ``<column>_<level>`` for each level."""
        return [
            *self.numbers,
            *(f"{c.column}_{level}" for c in self.categories for level in c.levels),
        ]

    @cached_property
    def column_starts(self) -> np.ndarray:
        """The first slot of each column, followed by the total slot count.

        The first slot of a categorical column is reserved for unknown levels.
        """
        widths = [_BINS] * len(self.numbers) + [
            len(c.levels) + 1 for c in self.categories
        ]
        return np.cumsum([0, *widths])

    @cached_property
    def slot_columns(self) -> np.ndarray:
        """The index of each slot's column within a point."""
        widths = np.diff(self.column_starts)
        return np.repeat(np.arange(len(widths)), widths)

    @property
    def slot_features(self) -> np.ndarray:
        """The index in ``feature_names`` of each splittable slot."""
        columns = self.slot_columns
        num_numeric = len(self.numbers)
        level_offsets = (
            np.arange(len(columns)) - num_numeric * _BINS - (columns - num_numeric + 1)
        )
        return np.where(columns < num_numeric, columns, num_numeric + level_offsets)

    def point(self, *extra_cols: Column | str) -> Column:
        """Build an array column of the numeric values, category codes and any extra columns."""
        numeric_cols = [col(name).cast("double") for name in self.numbers]
        return array(*numeric_cols, *(c.code() for c in self.categories), *extra_cols)

    def slots(self, points: np.ndarray) -> np.ndarray:
        """Map each point to one slot per column."""
        starts = self.column_starts[:-1]
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.bin_tops, points.T)
        ]
        codes = points[:, len(bins) : len(starts)]
        return (np.column_stack([*bins, codes]) + starts).astype(np.int16)

    def goes_right(self, row_slots: np.ndarray, split_slots: np.ndarray) -> np.ndarray:
        """Return whether each row takes the right branch, given its slot in the split column."""
        is_categorical = split_slots >= len(self.numbers) * _BINS
        return (row_slots > split_slots) | (is_categorical & (row_slots < split_slots))

    def best_splits(
        self, keys: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the split that most reduces squared error at each node.

        Returns the nodes, and their children as leaves. Overwrites ``histograms`` in place.
        """
        # Skip empty slots: they add no distinct split, and most slots are empty in small nodes.
        nonempty = np.flatnonzero((histograms != 0).any(axis=0))
        node_indices = nonempty // histograms.shape[2]
        for start in self.column_starts[: len(self.numbers)]:
            bins = histograms[:, :, start : start + _BINS]
            np.cumsum(bins, axis=2, out=bins)
        weight, total = histograms[:, :, _BINS - 1]
        left_weight, left_sum = (sums.take(nonempty) for sums in histograms)
        residual = left_sum - left_weight * (total / weight).take(node_indices)
        divisor = left_weight * (weight.take(node_indices) - left_weight)
        divisor[divisor == 0] = np.inf
        gains = np.zeros(histograms.shape[1:])
        gains.ravel()[nonempty] = np.divide(
            np.square(residual, out=residual), divisor, out=residual
        )
        best_slots = gains.argmax(axis=1)
        best_gains = gains[np.arange(len(keys)), best_slots] * weight
        to_split = np.flatnonzero(best_gains > _MIN_GAIN * total**2 / weight)

        parents = leaves(keys, weight, total)
        parents["slot"][to_split], parents["gain"][to_split] = (
            best_slots[to_split],
            best_gains[to_split],
        )
        left = histograms[:, to_split, best_slots[to_split]]
        child_stats = np.stack(
            [left, np.stack([weight, total])[:, to_split] - left], axis=2
        ).reshape(2, -1)
        return parents, leaves(
            (2 * keys[to_split, None] + [0, 1]).ravel(), *child_stats
        )


def leaves(
    keys: np.ndarray, weights: np.ndarray, weighted_sums: np.ndarray
) -> np.ndarray:
    """Create leaf nodes from their keys, weights and weighted target sums."""
    nodes = np.zeros(len(keys), NODE)
    nodes["key"], nodes["slot"] = keys, LEAF
    nodes["weight"], nodes["mean"] = weights, weighted_sums / weights
    return nodes
