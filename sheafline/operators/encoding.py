"""One-hot encoding and the feature space used by the supervised models.

One-hot vectors are never shuffled or cached in dense form. Each row is stored as a compact *point*
(its scaled numeric features followed by one code per categorical column) and is expanded inside
the task that needs it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    posexplode,
)

from sheafline.functions.constants import constant_array
from sheafline.operators.bounded import collect_bounded
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.scaling import Scaler, column_moments
from sheafline.session import run_concurrently

# Cardinality limit: models hold matrices of this dimension, and every task gets the level names.
MAX_LEVELS = 4_096


@dataclass(frozen=True)
class Category:
    """The one-hot encoded levels of a column, in code point order, with their row counts."""

    column: str
    levels: tuple[str, ...]
    counts: np.ndarray

    def code(self) -> Column:
        """Return the 1-based level index, or 0 if the value is missing or has no indicator."""
        return _level_index(self.levels, self.column)

    def without_first_level(self) -> "Category":
        """Return a copy that drops the first level, making it the reference level."""
        return Category(self.column, self.levels[1:], self.counts[1:])


def fit_categories(rows: DataFrame, columns: Sequence[str]) -> tuple[Category, ...]:
    """Collect the distinct levels and their counts for all columns in a single pass."""
    levels_df = rows.select(
        posexplode(array(*columns)).alias("position", "level")
    ).dropna()
    counts_df = levels_df.groupBy("position", "level").count()
    counts = sorted(
        collect_bounded(counts_df, MAX_LEVELS, f"levels to encode in {list(columns)}")
    )
    return tuple(
        Category(
            column,
            tuple(level for col_idx, level, _ in counts if col_idx == position),
            np.array(
                [count for col_idx, _, count in counts if col_idx == position],
                dtype=np.int64,
            ),
        )
        for position, column in enumerate(columns)
    )


@dataclass(frozen=True)
class FeatureSpace:
    """Scaled numeric features, then one-hot indicators scaled as ``(x - centre) / divisor``."""

    scaler: Scaler
    categories: tuple[Category, ...]
    indicator_centre: np.ndarray
    indicator_divisor: np.ndarray
    row_count: int

    @classmethod
    def of(
        cls,
        scaler: Scaler,
        categories: Sequence[Category],
        row_count: int,
        standardise_indicators: bool = False,
    ) -> "FeatureSpace":
        """Combine a scaler and categories that were fitted on the same ``row_count`` rows."""
        frequencies = np.concatenate([[], *(c.counts for c in categories)]) / max(
            1, row_count
        )
        if not standardise_indicators:
            frequencies = np.zeros_like(frequencies)
        stddevs = np.sqrt(frequencies * (1 - frequencies))
        divisors = np.where(stddevs > 0, stddevs, 1.0)
        return cls(scaler, tuple(categories), frequencies, divisors, row_count)

    @property
    def names(self) -> list[str]:
        """The feature names in order: the numeric columns, then ``<column>_<level>``."""
        indicators = [
            f"{c.column}_{level}" for c in self.categories for level in c.levels
        ]
        return [*self.scaler.columns, *indicators]

    @property
    def numeric_width(self) -> int:
        """The number of numeric features."""
        return len(self.scaler.scalings)

    @property
    def width(self) -> int:
        """The total number of features."""
        return self.numeric_width + len(self.indicator_centre)

    @property
    def indicator_offsets(self) -> np.ndarray:
        """The start offset of each category within the indicator features."""
        return np.cumsum([0, *(len(c.levels) for c in self.categories)])[:-1]

    def point(self, *extra_cols: Column | str) -> Column:
        """Build a compact array of the scaled numeric values, category codes and extra columns."""
        return array(
            *self.scaler.scaled(), *(c.code() for c in self.categories), *extra_cols
        )

    def dense(self) -> Column:
        """Build the dense feature vector as an array column."""
        parts = [self.scaler.point()]
        for category, offset in zip(self.categories, self.indicator_offsets):
            level_slice, code = (
                slice(offset, offset + len(category.levels)),
                category.code(),
            )
            off_values, on_values = (
                constant_array(
                    ((bit - self.indicator_centre) / self.indicator_divisor)[
                        level_slice
                    ],
                    "double",
                )
                for bit in (0, 1)
            )
            parts += [
                F.slice(off_values, 1, greatest(code - 1, lit(0))),
                F.slice(on_values, greatest(code, lit(1)), least(code, lit(1))),
                F.slice(off_values, code + 1, len(category.levels)),
            ]
        return concat(*parts)

    def expand(self, points: np.ndarray) -> np.ndarray:
        """Expand compact points into a dense feature matrix."""
        num_numeric = self.numeric_width
        matrix = np.empty((len(points), self.width))
        matrix[:, :num_numeric] = points[:, :num_numeric]
        matrix[:, num_numeric:] = (0 - self.indicator_centre) / self.indicator_divisor
        on_values = (1 - self.indicator_centre) / self.indicator_divisor
        for col_idx, offset in enumerate(self.indicator_offsets, start=num_numeric):
            row_indices = np.flatnonzero(points[:, col_idx])
            indicator_indices = (
                offset + points[row_indices, col_idx].astype(np.intp) - 1
            )
            matrix[row_indices, num_numeric + indicator_indices] = on_values[
                indicator_indices
            ]
        return matrix

    def distances(self) -> tuple[Column, Metric]:
        """Return a compact point and a metric equal to Euclidean distance on the dense vectors."""
        codes, costs = [], []
        for category, offset in zip(self.categories, self.indicator_offsets):
            cost = self.indicator_divisor[offset : offset + len(category.levels)] ** -2
            order = np.argsort(cost, kind="stable")
            codes.append(
                _level_index([category.levels[i] for i in order], category.column)
            )
            costs.append(np.concatenate([[0.0], cost[order]]))
        return array(*self.scaler.scaled(), *codes), Metric(
            self.numeric_width, tuple(costs)
        )

    def unscaled(self) -> "FeatureSpace":
        """Return the same feature space in its original units, with 0/1 indicators."""
        return FeatureSpace.of(
            Scaler.identity(self.scaler.columns), self.categories, self.row_count
        )


def fit_numeric_space(rows: DataFrame, numeric_cols: Sequence[str]) -> FeatureSpace:
    """Fit a feature space of standardised numeric columns, which must have no missing values."""
    moments = column_moments(rows, numeric_cols)
    return FeatureSpace.of(Scaler.standard(moments), (), moments[numeric_cols[0]].count)


def fit_one_hot_space(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> FeatureSpace:
    """Fit a feature space of standardised numeric columns and a 0/1 indicator for every level."""
    numeric_space, categories = run_concurrently(
        rows.sparkSession,
        lambda: fit_numeric_space(rows, numeric_cols),
        lambda: fit_categories(rows, categorical_cols),
    )
    return FeatureSpace.of(numeric_space.scaler, categories, numeric_space.row_count)


def fit_standardised_space(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> FeatureSpace:
    """Fit standardised numeric and indicator features, dropping each category's first level."""
    space = fit_one_hot_space(rows, numeric_cols, categorical_cols)
    categories = [category.without_first_level() for category in space.categories]
    return FeatureSpace.of(
        space.scaler, categories, space.row_count, standardise_indicators=True
    )


def _level_index(levels: Sequence[str], column: str) -> Column:
    position = array_position(constant_array(levels, "string"), col(column))
    return coalesce(position, lit(0)).cast("int")
