"""Exact order statistics and quantiles, without sorting or collecting the data.

Spark's built-in ``percentile`` merges every distinct value in one task. Here each pass only counts
values per bucket, which allows map-side aggregation regardless of skew. The counts identify the
bucket containing a target rank, and the next pass subdivides only that bucket. Millions of values
take two passes and trillions four, for all columns and ranks together.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, expr, floor, posexplode, when

from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import with_running_total
from sheafline.sources.storage import materialize

# The value range is unknown on the first pass, so use log-scale buckets: 64 per factor of e. Adding
# 746 makes the logarithm of every non-zero double positive, so opposite signs never share a bucket.
_MAGNITUDE_BUCKET = (
    "coalesce(floor(signum(value) * (ln(abs(double(value))) + 746) * 64), 0)"
)
_SUBDIVISIONS = 16_384

# Up to this many groups are treated as separate columns; more are ranked by a distributed sort.
_SMALL_GROUP_COUNT = 32


@dataclass
class OrderStatistics:
    """A column's non-null count and its values at selected zero-based ranks."""

    count: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the interpolated quantile. Its adjacent ranks must be in ``at_rank``."""
        return interpolate(self.at_rank.__getitem__, self.count, probability)


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values; ``below`` counts the values less than ``low``."""

    column: str
    low: float
    high: float
    below: int


class _Buckets(NamedTuple):
    """The non-empty buckets of one column or value range, in ascending order."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray


def order_statistics(
    df: DataFrame, columns: Sequence[str], ranks_fn: Callable[[str, int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Find the values at the ranks returned by ``ranks_fn(column, value_count)``.

    Nulls are skipped; all other values must be finite.
    """
    stats = {column: OrderStatistics() for column in columns}
    values_df = df.select(posexplode(array(*columns)).alias("series", "value"))
    bucketed_df = values_df.filter("value IS NOT NULL").withColumn(
        "bucket", expr(_MAGNITUDE_BUCKET)
    )
    pending = {}
    for series, buckets in _count_buckets(bucketed_df).items():
        column = columns[series]
        stats[column].count = int(buckets.size.sum())
        pending |= _resolve_ranks(
            stats[column], column, 0, buckets, ranks_fn(column, stats[column].count)
        )
    while pending:
        target_ranks = pending
        ranges = list(pending)
        pending = {}
        for series, buckets in _count_buckets(_subdivide(df, ranges)).items():
            bounds = ranges[series]
            pending |= _resolve_ranks(
                stats[bounds.column],
                bounds.column,
                bounds.below,
                buckets,
                target_ranks[bounds],
            )
    return stats


def ranks_around(count: int, probabilities: Iterable[float]) -> set[int]:
    """Return the ranks needed to interpolate the given quantiles of ``count`` values."""
    positions = [probability * (count - 1) for probability in probabilities]
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def interpolate(
    value_at_rank: Callable[[int], float], count: int, probability: float
) -> float | None:
    """Return the quantile at position ``probability * (count - 1)``, or None if ``count`` is 0."""
    if count == 0:
        return None
    position = probability * (count - 1)
    neighbours = [
        value_at_rank(math.floor(position)),
        value_at_rank(math.ceil(position)),
    ]
    return float(np.quantile(neighbours, position % 1))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles per column; each is None for an empty column."""
    stats = order_statistics(
        df, columns, lambda _, count: ranks_around(count, probabilities)
    )
    return {
        column: [stats[column].quantile(p) for p in probabilities] for column in columns
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Compute a single linearly interpolated quantile of a column."""
    return exact_quantiles(df, [column], [probability])[column][0]


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column."""
    return {
        name: quantiles[0]
        for name, quantiles in exact_quantiles(df, columns, [0.5]).items()
    }


def grouped_quantiles(
    df: DataFrame, key: str, column: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute exact quantiles of a column per key, for any number of groups of any size.

    The result has the key and one column per entry of ``probabilities``. Keys and values must
    not be null.
    """
    keys = [row[0] for row in df.select(key).distinct().take(_SMALL_GROUP_COUNT + 1)]
    if not 0 < len(keys) <= _SMALL_GROUP_COUNT:
        return _quantiles_by_ranking(df, key, column, probabilities)
    masked_df = df.select(
        [when(col(key) == key_value, col(column)) for key_value in keys]
    )
    masked_df = masked_df.toDF(*(f"group_{index}" for index in range(len(keys))))
    group_quantiles = exact_quantiles(
        masked_df, masked_df.columns, list(probabilities.values())
    )
    dtypes = {key: dict(df.dtypes)[key], **dict.fromkeys(probabilities, "double")}
    return create_local_dataframe(
        df.sparkSession,
        [
            (key_value, *quantiles)
            for key_value, quantiles in zip(keys, group_quantiles.values())
        ],
        ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items()),
    )


def _quantiles_by_ranking(
    df: DataFrame, key: str, column: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute quantiles by ranking across range partitions, so a large group spans many tasks."""
    value_counts_df = df.groupBy(key, column).agg(F.count("*").alias("copies"))
    ranked_df = materialize(
        with_running_total(value_counts_df, [key, column], "copies", "before")
    )
    group_stats_df = ranked_df.groupBy(key).agg(
        F.min("before").alias("first"), F.sum("copies").alias("size")
    )
    rank = col("before") - col("first")

    def quantile_expr(probability: float) -> Column:
        position = probability * (col("size") - 1)
        low = F.max(when(rank <= floor(position), col(column)))
        high = F.max(when(rank <= ceil(position), col(column)))
        return low + (high - low) * F.max(position % 1)

    quantiles = [quantile_expr(p).alias(name) for name, p in probabilities.items()]
    joined_df = Lookup.measured(group_stats_df).join(ranked_df, [key], spread_by=column)
    return joined_df.groupBy(key).agg(*quantiles)


def _subdivide(df: DataFrame, ranges: Sequence[_ValueRange]) -> DataFrame:
    """Return the values within each range, with the range index and their bucket in that range."""
    cases = []
    for bounds in ranges:
        dtype = "bigint" if isinstance(bounds.low, int) else "double"
        value = f"{dtype}(`{bounds.column}`)"
        low = f"{dtype}('{bounds.low}')"
        high = f"{dtype}('{bounds.high}')"
        bucket = f"floor(({value} - {low}) / ({high} - {low}) * {_SUBDIVISIONS})"
        struct_expr = f"named_struct('value', {value}, 'bucket', {bucket})"
        cases.append(
            f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {struct_expr} END"
        )
    exploded_df = df.selectExpr(
        f"posexplode(array({', '.join(cases)})) AS (series, hit)"
    )
    return exploded_df.filter("hit IS NOT NULL").select("series", "hit.*")


def _count_buckets(bucketed_df: DataFrame) -> dict[int, _Buckets]:
    """Collect each bucket's count, min and max in one pass.

    The number of buckets is bounded regardless of the row count.
    """
    bucket_stats_df = bucketed_df.groupBy("series", "bucket").agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    table = bucket_stats_df.toArrow().sort_by("bucket")
    series = table["series"].to_numpy()
    return {
        series_id: _Buckets(
            *(table[name].to_numpy()[series == series_id] for name in _Buckets._fields)
        )
        for series_id in np.unique(series).tolist()
    }


def _resolve_ranks(
    stats: OrderStatistics,
    column: str,
    rank_offset: int,
    buckets: _Buckets,
    ranks: Iterable[int],
) -> dict[_ValueRange, list[int]]:
    """Record ranks at a bucket's min or max in ``stats``; return the rest by value range."""
    end_ranks = rank_offset + np.cumsum(buckets.size)
    pending = defaultdict(list)
    for rank in ranks:
        index = np.searchsorted(end_ranks, rank, side="right")
        first_rank = int(end_ranks[index] - buckets.size[index])
        last_rank = int(end_ranks[index] - 1)
        low = buckets.low[index].item()
        high = buckets.high[index].item()
        if rank == first_rank or low == high:
            stats.at_rank[rank] = low
        elif rank == last_rank:
            stats.at_rank[rank] = high
        else:
            pending[_ValueRange(column, low, high, first_rank)].append(rank)
    return pending
