"""Deterministic, exact-size samples and train/test splits based only on row keys.

Rows are ordered by the MD5 of ``<seed>:<key>``, so the result is the same for any partitioning,
row order or task retry, and any SQL engine can reproduce it.
"""

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    log2,
    md5,
    substring,
    when,
)

from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import first_rows, top_per_group
from sheafline.sources.storage import materialize

SEED = 42
SPLIT = "split_name"
TEST_FRACTION = Fraction(1, 5)

_DIGEST = "_digest"
_DIGITS_PER_PASS = 3


def shuffle_key(key: str, seed: int = SEED) -> Column:
    """Return the seeded MD5 hex digest used to sort rows in a reproducible random order."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def exact_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows without replacement; ``place`` is each row's position in the sample."""
    hashed_df = df.withColumn(_DIGEST, shuffle_key(key, seed))
    # Without this filter, every partition would send ``size`` rows to the single sort task.
    sampled_df = hashed_df.filter(
        col(_DIGEST) <= _find_digest_cutoff(hashed_df, lambda count: min(count, size))
    )
    return first_rows(sampled_df, [_DIGEST], size).drop(_DIGEST)


def exact_group_samples(
    df: DataFrame, group_col: str, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows per group, using the same ordering as ``exact_sample``.

    Candidates are prefiltered using each group's digest counts by magnitude, which avoids fully
    sorting a large group.
    """
    leading_digits = conv(substring(_DIGEST, 1, 15), 16, 10).cast("bigint")
    hashed_df = df.withColumn(_DIGEST, shuffle_key(key, seed))
    hashed_df = hashed_df.withColumn("_magnitude", floor(log2(leading_digits + 1)))
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_magnitude")
    ) - col("count")
    buckets_df = (
        hashed_df.groupBy(group_col, "_magnitude")
        .count()
        .withColumn("is_needed", preceding_count < size)
    )
    limits_df = (
        buckets_df.filter("is_needed")
        .groupBy(group_col)
        .agg(F.max("_magnitude").alias("_limit"))
    )
    candidates_df = (
        Lookup.measured(limits_df)
        .join(hashed_df, [group_col], key)
        .filter("_magnitude <= _limit")
    )
    return top_per_group(candidates_df, [group_col], [_DIGEST], size).select(
        *df.columns, "place"
    )


def with_split(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: 'test' for exactly ``ceil(n * test_fraction)`` rows, else 'train'."""
    return _split_by_digest(
        df.withColumn(_DIGEST, shuffle_key(key, seed)), test_fraction
    )


def materialize_with_split(
    df: DataFrame, key: str, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split like ``with_split``, materializing the hashed rows to avoid recomputation on reuse."""
    return _split_by_digest(
        materialize(df.withColumn(_DIGEST, shuffle_key(key, seed))), test_fraction
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training set of a DataFrame with a ``split_name`` column."""
    return df.filter(col(SPLIT) == "train")


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the test set of a DataFrame with a ``split_name`` column."""
    return df.filter(col(SPLIT) == "test")


def _split_by_digest(df: DataFrame, test_fraction: Fraction) -> DataFrame:
    is_test = col(_DIGEST) <= _find_digest_cutoff(
        df, lambda count: math.ceil(count * test_fraction)
    )
    return df.withColumn(SPLIT, when(is_test, "test").otherwise("train")).drop(_DIGEST)


def _find_digest_cutoff(
    hashed_df: DataFrame, sample_size_fn: Callable[[int], int]
) -> str:
    """Find an inclusive upper bound for exactly the lowest ``sample_size_fn(row_count)`` digests.

    Each pass counts digests by their next three hex digits and narrows to the prefix containing
    the cutoff, so it collects at most 4,096 counts to the driver and needs no distributed sort.
    """
    prefix, remaining = "", None
    while True:
        next_prefix = substring(_DIGEST, 1, len(prefix) + _DIGITS_PER_PASS).alias(
            "prefix"
        )
        matching_df = (
            hashed_df.filter(col(_DIGEST).startswith(prefix)) if prefix else hashed_df
        )
        buckets = matching_df.groupBy(next_prefix).count().toArrow().sort_by("prefix")
        sizes = buckets["count"].to_numpy()
        if remaining is None:
            remaining = sample_size_fn(int(sizes.sum()))
        if remaining == 0:
            return ""
        index = int(np.searchsorted(np.cumsum(sizes), remaining))
        remaining -= int(sizes[:index].sum())
        previous_prefix = prefix
        prefix = buckets["prefix"][index].as_py()
        if remaining == sizes[index]:
            return prefix.ljust(32, "f")
        if prefix == previous_prefix:
            raise ValueError("an exact split needs a unique key")
