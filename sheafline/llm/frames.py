"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from sheafline.operators import bounded
from sheafline.operators.joins import SALT, salt_hot_keys
from sheafline.session import setting
from sheafline.sources.storage import scratch_table

# Groups with fewer rows than this are not worth splitting.
_MIN_ROWS_PER_PARTITION = 100


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 truncated to 128 bits, enough to distinguish trillions of texts."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with setting(df.sparkSession, cleanup_key, "true"):
        return scratch_table(df)


def estimate_rows_per_partition(spark: SparkSession, row_count: int) -> int:
    """Estimate the rows per shuffle partition, capped at the per-task row limit."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        bounded.TASK_ROWS,
        max(_MIN_ROWS_PER_PARTITION, int(row_count) // num_partitions),
    )


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join materialized facts to a corpus-scale table, salting keys larger than an average partition."""
    rows_per_partition = estimate_rows_per_partition(
        fact_df.sparkSession, fact_df.count()
    )
    fact_df, lookup_df = salt_hot_keys(
        fact_df, lookup_df, [join_key], salt_by, rows_per_partition
    )
    return fact_df.join(lookup_df.hint("merge"), [join_key, SALT], how).drop(SALT)
