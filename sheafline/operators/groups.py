"""Compare groups of rows defined by label, cluster, flag or overlapping conditions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from sheafline.functions.numbers import one_if_zero, percentage

# Conditions are inlined in the query plan, so callers that load them from a table apply this limit.
MAX_CONDITIONS = 1_000


def tag_matches(
    df: DataFrame, conditions: Mapping[int, Column], id_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's id in ``id_col``.

    All conditions are evaluated in one scan, without a join.
    """
    ids = array(*(when(condition, key) for key, condition in conditions.items()))
    return df.withColumn(id_col, explode(ids.cast("array<bigint>"))).dropna(
        subset=[id_col]
    )


def means_by_label(
    df: DataFrame, dimensions: Sequence[str], value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``record_count`` and ``mean`` value per ``dimension`` and non-null ``label``."""
    return (
        df.unpivot([*within, value_col], list(dimensions), "dimension", "label")
        .dropna(subset=["label"])
        .groupBy(*within, "dimension", "label")
        .agg(F.count("*").alias("record_count"), avg(value_col).alias("mean"))
    )


def cluster_profiles(
    df: DataFrame, cluster_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the record count, percentage, mean and z-score per cluster and ``feature``.

    The z-score standardises the mean across clusters. The windows run over the aggregated data,
    which has one row per cluster and feature.
    """
    means = df.groupBy(cluster_col).agg(
        F.count("*").alias("record_count"), *(avg(c).alias(c) for c in columns)
    )
    profiles = means.unpivot(
        [cluster_col, "record_count"], list(columns), "feature", "mean_value"
    )
    window = Window.partitionBy("feature")
    count = col("record_count")
    mean = col("mean_value")
    has_variance = F.min(mean).over(window) < F.max(mean).over(window)
    stddev = one_if_zero(when(has_variance, stddev_samp(mean).over(window)))
    return profiles.select(
        cluster_col,
        "feature",
        count,
        percentage(count, F.sum(count).over(window)).alias("record_pct"),
        mean,
        ((mean - avg(mean).over(window)) / stddev).alias("z_score"),
    )


def deviation_profile(
    df: DataFrame, is_flagged: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute the normal and flagged means per ``feature``, and their percentage difference."""
    means = [
        struct(
            lit(name).alias("feature"),
            count_if(is_flagged).alias("flagged_count"),
            avg(when(~is_flagged, col(name))).alias("normal_mean"),
            avg(when(is_flagged, col(name))).alias("flagged_mean"),
        )
        for name in columns
    ]
    normal = col("normal_mean")
    flagged = col("flagged_mean")
    profile = df.agg(array(*means).alias("features")).select(inline("features"))
    return profile.withColumn(
        "deviation_pct", 100 * (flagged - normal) / one_if_zero(normal)
    )
