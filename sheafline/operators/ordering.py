"""Ordering and ranking helpers that avoid moving a table or a large group into one partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from sheafline.functions.constants import constant_array
from sheafline.sources.storage import materialize


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer column ``weight_col``, excluding the current row.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. The sort key should be unique, which also avoids skew. Spark reads ``df`` twice to
    choose the range boundaries, so materialize it first if it is expensive to compute.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").sum(weight_col).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offset = constant_array(itertools.accumulate(ordered_totals, initial=0), "bigint")[
        col("_range")
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.select(
        *df.columns,
        (offset + F.sum(weight_col).over(window) - col(weight_col)).alias(output_col),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive global row number in sort order, beginning at ``start``."""
    numbered_df = with_running_total(
        df.withColumn("_one", lit(1)), order_by, "_one", output_col
    )
    return numbered_df.drop("_one").withColumn(output_col, col(output_col) + start)


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    count: int,
    output_col: str = "place",
) -> DataFrame:
    """Return each group's first ``count`` rows in sort order, numbered from 1.

    For counts up to a thousand, Spark applies the limit before the shuffle as well, so a large
    group shuffles only ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= count)


def first_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the table's first ``count`` rows in sort order, numbered from 1."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))


def ordered_list(value: Column | str, *order_by: Column | str) -> Column:
    """Collect values into a list sorted by ``order_by``. Use only for groups of bounded size."""
    keys = [col(key) if isinstance(key, str) else key for key in (*order_by, value)]
    entry = struct(*(key.alias(f"_{position}") for position, key in enumerate(keys)))
    return sort_array(collect_list(entry))[f"_{len(order_by)}"]
