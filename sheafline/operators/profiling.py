"""Column-level profiling for tables in which all missing values are represented as null."""

import itertools
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    array,
    arrays_zip,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from sheafline.operators.bounded import as_dicts, create_local_dataframe
from sheafline.operators.quantiles import exact_quantiles
from sheafline.operators.scaling import column_moments
from sheafline.session import run_concurrently

# HyperLogLog distinct counts use 2 ** 15 registers, for a standard error of 0.6%.
_SKETCH_BITS = 15

# The number of possible null patterns across sixteen columns.
_MAX_PATTERNS = 1 << 16


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null and null counts per column, plus moments and exact quartiles if numeric."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    (total, *non_null_counts), moments, quartiles = run_concurrently(
        df.sparkSession,
        lambda: df.agg(count("*"), *map(count, columns)).collect()[0],
        lambda: column_moments(df, numeric_cols) if numeric_cols else {},
        lambda: (
            exact_quantiles(df, numeric_cols, [0.25, 0.5, 0.75]) if numeric_cols else {}
        ),
    )

    def get_numeric_stats(name: str) -> list[float | None]:
        if name not in numeric_cols:
            return [None] * 7
        stats = moments[name]
        return [
            stats.mean,
            stats.sample_deviation,
            stats.low,
            *quartiles[name],
            stats.high,
        ]

    return create_local_dataframe(
        df.sparkSession,
        [
            (name, name in numeric_cols, n, total - n, *get_numeric_stats(name))
            for name, n in zip(columns, non_null_counts)
        ],
        "column_name string, is_numeric boolean, present_count bigint, missing_count bigint, "
        "mean double, std double, min_value double, q25 double, q50 double, q75 double, "
        "max_value double",
    )


def duplicate_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the total, distinct and duplicate record counts."""
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    totals_df = counts_df.selectExpr(
        "zeroifnull(sum(copies)) AS total_records", "count(*) AS distinct_records"
    )
    return totals_df.selectExpr(
        "*", "total_records - distinct_records AS duplicate_count"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, over rows where neither is null.

    The result is null if either column is constant, where Spark's ``corr`` would raise an error. A
    single pass aggregates moments by null pattern, so that pairs share their columns' moments. The
    resulting groups, at most ``2 ** len(columns)``, are then pooled for each pair.
    """
    col_exprs = [f"double(`{name}`)" for name in columns]
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    agg_exprs = {"n": "count(*)"}
    for a, b in pairs:
        agg_exprs[f"cov_{a}_{b}"] = f"covar_pop({col_exprs[a]}, {col_exprs[b]})"
    for a, col_expr in enumerate(col_exprs):
        agg_exprs |= {
            f"{agg}_{a}": f"{agg}({col_expr})" for agg in ("sum", "min", "max")
        }
        agg_exprs[f"cov_{a}_{a}"] = f"var_pop({col_expr})"
    non_null_mask = concat(
        *(expr(f"if({col_expr} IS NULL, '0', '1')") for col_expr in col_exprs)
    )
    moments_df = df.groupBy(non_null_mask.alias("present")).agg(
        *(expr(f"{agg} AS {name}") for name, agg in agg_exprs.items())
    )
    groups = sorted(as_dicts(moments_df, _MAX_PATTERNS), key=itemgetter("present"))

    matrix = {}
    for a, b in pairs:
        complete_groups = [
            group
            for group in groups
            if group["present"][a] == group["present"][b] == "1"
        ]
        matrix[a, b] = matrix[b, a] = sum(
            group["n"] for group in complete_groups
        ), _pooled_pearson(complete_groups, a, b)
    return create_local_dataframe(
        df.sparkSession,
        [(columns[a], columns[b], *matrix[a, b]) for a, b in sorted(matrix)],
        "feature_a string, feature_b string, pair_count bigint, correlation double",
    )


def _pooled_pearson(groups: Sequence[dict], a: int, b: int) -> float | None:
    """Compute the Pearson correlation of two columns by pooling per-group moments."""

    def get_stat(name: str) -> np.ndarray:
        return np.array([group[name] for group in groups])

    def mean_offsets(column: int) -> np.ndarray:
        sums = get_stat(f"sum_{column}")
        return sums / get_stat("n") - sums.sum() / get_stat("n").sum()

    def comoment(first: int, second: int) -> float:
        return get_stat("n") @ (
            get_stat(f"cov_{first}_{second}")
            + mean_offsets(first) * mean_offsets(second)
        )

    if not groups or any(
        get_stat(f"min_{c}").min() == get_stat(f"max_{c}").max() for c in (a, b)
    ):
        return None
    if a == b:
        return 1.0
    denominator = np.sqrt(comoment(a, a)) * np.sqrt(comoment(b, b))
    return float(np.clip(comoment(a, b) / denominator, -1, 1)) if denominator else None


def estimated_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Estimate each column's percentiles in one pass, to within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    # Merging the sketches of many partitions can use up part of the error margin.
    accuracy = round(4 / rank_error)

    def build_summary(name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            lit(list(percentiles)).alias("pct"),
            count(name).alias("value_count"),
            approx_percentile(col(name).cast("double"), probabilities, accuracy).alias(
                "estimate"
            ),
        )

    return (
        df.agg(array(*map(build_summary, columns)).alias("sketches"))
        .select(inline("sketches"))
        .select("feature", "value_count", inline(arrays_zip("pct", "estimate")))
        .select("feature", "pct", "value_count", "estimate")
    )


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and distinct count (within ~1%) in one pass."""

    def build_summary(name: str) -> Column:
        hashes = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashes, _SKETCH_BITS)
        # Union the sketch with itself, as an unmerged sketch's estimate depends on input order.
        estimate = hll_sketch_estimate(hll_union(sketch, sketch))
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("present_count"),
            estimate.alias("distinct_estimate"),
        )

    return df.agg(array(*map(build_summary, columns)).alias("columns")).select(
        inline("columns")
    )
