"""Distributions of numeric columns: histograms, kernel densities, box plots and IQR outliers.

The columns must contain only finite values.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from sheafline.functions.numbers import linspace_value
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.joins import Lookup
from sheafline.operators.quantiles import exact_quantiles, grouped_quantiles
from sheafline.operators.scaling import column_moments

# Padding on each side of the histogram range when all values are equal.
CONSTANT_RANGE_MARGIN = 0.5

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_IQR_MULTIPLIER = 1.5

# Both are in bandwidths. Replacing values with their bin mean changes the density by well under
# 1%. Beyond the cutoff, even a trillion values contribute less than that.
_KDE_BIN_WIDTH = 1 / 64
_KERNEL_CUTOFF = 9


class Quartiles(NamedTuple):
    """The three quartiles, as scalars or column expressions."""

    q25: float | Column
    q50: float | Column
    q75: float | Column

    def encloses(self, value: Column) -> Column:
        """Return whether ``value`` is between Q1 - 1.5 * IQR and Q3 + 1.5 * IQR, inclusive."""
        margin = _IQR_MULTIPLIER * (self.q75 - self.q25)
        return value.between(self.q25 - margin, self.q75 + margin)


def quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the exact quartiles of each column, omitting columns with no values."""
    quantiles = exact_quantiles(df, columns, list(_QUARTILES.values()))
    return {
        name: Quartiles(*values)
        for name, values in quantiles.items()
        if None not in values
    }


def is_iqr_outlier(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of ``columns`` is outside its IQR fences."""
    outlier_flags = (
        ~q.encloses(col(name)) for name, q in quartiles(df, columns).items()
    )
    return reduce(operator.or_, outlier_flags, lit(False))


def box_plot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count for each ``feature``."""
    records = [(name, *q) for name, q in quartiles(df, columns).items()]
    quartiles_df = create_local_dataframe(
        df.sparkSession, records, "feature string, q25 double, q50 double, q75 double"
    )
    return _aggregate_box_stats(
        _unpivot_and_join(df, columns, quartiles_df), "feature", "value"
    )


def grouped_box_plot_stats(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute box plot statistics of ``column`` for each group."""
    values_df = df.select(key, column)
    lookup = Lookup.measured(grouped_quantiles(values_df, key, column, _QUARTILES))
    return _aggregate_box_stats(
        lookup.join(values_df, [key], spread_by=column), key, column
    )


def fence_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report the quartiles, IQR, and outlier count and percentage for each ``feature``."""
    return box_plot_stats(df, columns).selectExpr(
        "feature",
        "q25",
        "q75",
        "q75 - q25 AS iqr",
        "flier_count AS outlier_count",
        "100 * flier_count / record_count AS outlier_pct",
    )


def bin_number(
    value: Column, low: Column | float, high: Column | float, bins: int
) -> Column:
    """Return the 0-based equal-width bin index of ``value``. The last bin includes ``high``."""
    return least(floor(bins * (value - low) / (high - low)), lit(bins - 1)).cast("int")


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a histogram of each column, with the column name in ``feature``."""
    unpivoted_df = df.unpivot([], list(columns), "feature", "value")
    return grouped_histograms(unpivoted_df, "feature", "value", bins)


def grouped_histograms(df: DataFrame, key: str, column: str, bins: int) -> DataFrame:
    """Compute the bin edges, count and density for each key and ``bin_no``.

    Each group is binned over its own range, and empty bins are included.
    """
    value = col(column)
    low = col("low")
    high = col("high")
    margin = when(F.min(value) < F.max(value), 0.0).otherwise(CONSTANT_RANGE_MARGIN)
    range_aggs = count("*"), F.min(value) - margin, F.max(value) + margin
    ranges = Lookup.measured(
        df.groupBy(key).agg(*range_aggs).toDF(key, "total", "low", "high")
    )
    binned_df = ranges.join(df.select(key, column), [key], spread_by=column).select(
        *ranges.table.columns,
        bin_number(value, low, high, bins).alias("bin_no"),
        lit(1).alias("weight"),
    )
    grid_df = ranges.table.select("*", explode(sequence(lit(0), lit(bins - 1))), lit(0))
    width = (high - low) / bins
    return (
        binned_df.union(grid_df)
        .groupBy(*ranges.table.columns, "bin_no")
        .agg(F.sum("weight").alias("record_count"))
        .select(
            key,
            "bin_no",
            (low + col("bin_no") * width).alias("bin_low"),
            (low + col("bin_no") * width + width).alias("bin_high"),
            "record_count",
            (col("record_count") / (col("total") * width)).alias("density"),
        )
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], num_points: int
) -> DataFrame:
    """Compute a Gaussian KDE per ``feature`` at evenly spaced ``x``, using Scott's bandwidth.

    Values are binned first, so the kernel is evaluated per bin and nearby grid point, not per row.
    """
    params_df = create_local_dataframe(
        df.sparkSession,
        [
            (name, m.count, m.low, m.high, m.sample_deviation * m.count**-0.2)
            for name, m in column_moments(df, columns).items()
            if m.deviation
        ],
        "feature string, total bigint, low double, high double, bandwidth double",
    )
    value, low, high, bandwidth = map(col, ("value", "low", "high", "bandwidth"))
    binned_df = (
        _unpivot_and_join(df, columns, params_df)
        .groupBy(
            *params_df.columns, floor((value - low) / (_KDE_BIN_WIDTH * bandwidth))
        )
        .agg(avg(value).alias("value"), count("*").alias("weight"))
    )
    step = (high - low) / (num_points - 1)
    first = greatest(floor((value - _KERNEL_CUTOFF * bandwidth - low) / step), lit(0))
    last = least(
        ceil((value + _KERNEL_CUTOFF * bandwidth - low) / step), lit(num_points - 1)
    )
    x = linspace_value(low, high, col("point_no"), num_points)
    kernel_sums_df = (
        binned_df.withColumn(
            "point_no", explode(sequence(first.cast("int"), last.cast("int")))
        )
        .groupBy("feature", "point_no")
        .agg(
            F.sum(col("weight") * exp(-(((x - value) / bandwidth) ** 2) / 2)).alias(
                "mass"
            )
        )
    )
    grid_df = params_df.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
    )
    density = zeroifnull("mass") / (col("total") * bandwidth * math.sqrt(2 * math.pi))
    # Safe to broadcast: there is at most one sum per grid point.
    return grid_df.join(
        broadcast(kernel_sums_df), ["feature", "point_no"], "left"
    ).select("feature", "point_no", x.alias("x"), density.alias("density"))


def binned_rate(df: DataFrame, column: str, label: str, bins: int) -> DataFrame:
    """Compute the mean binary label per non-empty bin. Bins are 1-based and right-closed."""
    moments = column_moments(df, [column])[column]
    low = moments.low or 0.0
    value_range = (moments.high or 0.0) - (moments.low or 0.0)
    raw_bin = ceil(bins * (col(column) - low) / (value_range or 1.0))
    bin_no = greatest(least(raw_bin, lit(bins)), lit(1)).cast("int").alias("bin_no")
    rates_df = df.groupBy(bin_no).agg(
        count("*").alias("record_count"), avg(label).alias("rate")
    )
    midpoint = low + (col("bin_no") - 0.5) * value_range / bins
    return rates_df.select("bin_no", midpoint.alias("midpoint"), "record_count", "rate")


def _unpivot_and_join(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Unpivot to ``feature`` and ``value``, then broadcast join one row of stats per feature."""
    unpivoted_df = df.unpivot([], list(columns), "feature", "value")
    return unpivoted_df.join(broadcast(stats_df), "feature")


def _aggregate_box_stats(df: DataFrame, key: str, column: str) -> DataFrame:
    is_inlier = Quartiles(*map(col, _QUARTILES)).encloses(col(column))
    return df.groupBy(key).agg(
        count("*").alias("record_count"),
        *(F.max(name).alias(name) for name in _QUARTILES),
        F.min(when(is_inlier, col(column))).alias("whisker_low"),
        F.max(when(is_inlier, col(column))).alias("whisker_high"),
        count_if(~is_inlier).alias("flier_count"),
    )
