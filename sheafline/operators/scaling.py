"""Exact median imputation and scaling for numeric columns.

MLlib's transformers are not used because their results differ: they use approximate medians and
quartiles, the sample standard deviation, and 0.5 for a constant column under min-max scaling.

All functions expect missing values to be represented as null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from sheafline.operators.quantiles import (
    OrderStatistics,
    exact_medians,
    interpolate,
    order_statistics,
    ranks_around,
)


class Moments(NamedTuple):
    """Summary statistics of a column's non-null values; all but ``count`` are None if empty."""

    count: int
    mean: float | None
    deviation: float | None
    low: float | None
    high: float | None

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation (divisor n - 1); ``deviation`` uses divisor n."""
        if self.count < 2:
            return None
        return self.deviation * (self.count / (self.count - 1)) ** 0.5


@dataclass(frozen=True)
class Scaling:
    """Scales one column as ``(x - centre) / divisor``, first imputing nulls with ``fill``."""

    column: str
    centre: float = 0.0
    divisor: float = 1.0
    fill: float | None = None

    def scaled(self) -> Column:
        """Return the scaled column expression."""
        value = col(self.column)
        if self.fill is not None:
            value = coalesce(value, lit(self.fill))
        return (value - self.centre) / self.divisor


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler for several columns, applicable to any DataFrame that contains them."""

    scalings: tuple[Scaling, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the scaled columns, in order."""
        return [scaling.column for scaling in self.scalings]

    def scaled(self, suffix: str = "") -> list[Column]:
        """Return one scaled column per feature, with ``suffix`` appended to its name."""
        return [
            scaling.scaled().alias(scaling.column + suffix) for scaling in self.scalings
        ]

    def point(self) -> Column:
        """Return all scaled features as a single array column."""
        return array(*(scaling.scaled() for scaling in self.scalings))

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert scaled points, one per row, back to their original units."""
        return points * [s.divisor for s in self.scalings] + [
            s.centre for s in self.scalings
        ]

    @classmethod
    def identity(cls, columns: Sequence[str]) -> "Scaler":
        """Create a scaler that leaves values unchanged."""
        return cls(tuple(Scaling(name) for name in columns))

    @classmethod
    def standard(cls, moments: Mapping[str, Moments]) -> "Scaler":
        """Create a z-score scaler from the mean and population standard deviation."""
        return cls(
            tuple(_scaling(name, m.mean, m.deviation) for name, m in moments.items())
        )

    @classmethod
    def min_max(cls, moments: Mapping[str, Moments]) -> "Scaler":
        """Create a scaler that maps the observed range to [0, 1]; new data may fall outside it."""
        ranges = {
            name: m.high - m.low if m.count else None for name, m in moments.items()
        }
        return cls(
            tuple(_scaling(name, m.low, ranges[name]) for name, m in moments.items())
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute each column's count, mean, population standard deviation, min and max in one pass."""
    stats_template = "struct(count({0}), avg({0}), stddev_pop({0}), min({0}), max({0}))"
    stats_row = df.selectExpr(
        *(stats_template.format(f"double(`{name}`)") for name in columns)
    ).collect()[0]
    moments = {name: Moments(*values) for name, values in zip(columns, stats_row)}
    # Rounding errors when merging partitions can give a constant column a tiny standard deviation.
    return {
        name: (
            m._replace(mean=m.low, deviation=0.0) if m.count and m.low == m.high else m
        )
        for name, m in moments.items()
    }


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill their nulls; a fill value of None keeps nulls."""
    return df.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(value))
            for name, value in fill_values.items()
        }
    )


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a standard scaler on columns that contain no nulls."""
    return Scaler.standard(column_moments(df, columns))


def fit_imputed_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a standard scaler with median imputation. An all-null column scales to 0."""
    medians = {
        name: median or 0.0 for name, median in exact_medians(df, columns).items()
    }
    scaler = fit_standard(fill_nulls(df, medians), columns)
    return Scaler(tuple(replace(s, fill=medians[s.column]) for s in scaler.scalings))


def fit_imputed_robust(df: DataFrame, columns: Sequence[str], row_count: int) -> Scaler:
    """Fit a robust scaler: impute the median, subtract it, and divide by the imputed column's IQR.

    Imputation only inserts copies of the median in the middle of the sorted values, so the imputed
    quartiles are order statistics of the original column and come from the same passes as its
    median. ``row_count`` includes rows with nulls.
    """

    def to_original_rank(rank: int, non_null_count: int) -> int | None:
        midpoint = non_null_count // 2
        null_count = row_count - non_null_count
        if rank < midpoint:
            return rank
        return rank - null_count if rank >= midpoint + null_count else None

    def get_required_ranks(_: str, non_null_count: int) -> set[int]:
        quartile_ranks = {
            to_original_rank(rank, non_null_count)
            for rank in ranks_around(row_count, [0.25, 0.75])
        }
        return ranks_around(non_null_count, [0.5]) | (quartile_ranks - {None})

    def build_robust_scaling(name: str, stats: OrderStatistics) -> Scaling:
        median = stats.quantile(0.5) or 0.0

        def get_imputed_value(rank: int) -> float:
            return stats.at_rank.get(to_original_rank(rank, stats.count), median)

        q1, q3 = (
            interpolate(get_imputed_value, row_count, p) or 0.0 for p in (0.25, 0.75)
        )
        return replace(_scaling(name, median, q3 - q1), fill=median)

    column_stats = order_statistics(df, columns, get_required_ranks)
    return Scaler(
        tuple(build_robust_scaling(name, stats) for name, stats in column_stats.items())
    )


def _scaling(column: str, centre: float | None, divisor: float | None) -> Scaling:
    return Scaling(column, centre or 0.0, divisor or 1.0)
