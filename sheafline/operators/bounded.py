"""Task size limits and helpers for partitioning, collecting and broadcasting bounded data."""

import math
import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum rows a task may hold in memory at once. Larger groups are split or salted.
TASK_ROWS = 250_000

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = 32 << 20

# Minimum number of rows that justifies the overhead of a separate task.
MIN_TASK_ROWS = 2_000

# Above this, shuffle blocks get too small, so each partition processes several tasks in sequence.
_MAX_PARTITIONS = 50_000


def rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return a per-task row count that keeps every core busy, capped at ``TASK_ROWS``."""
    rows_per_core = math.ceil(row_count / spark.sparkContext.defaultParallelism)
    return min(TASK_ROWS, max(MIN_TASK_ROWS, rows_per_core))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process the rows at ``rows_per_task`` each."""
    return max(1, math.ceil(row_count / rows_per_task(spark, row_count)))


def require_rows(row_count: int) -> None:
    """Raise a descriptive ``ValueError`` if there are no rows to fit a model on."""
    if row_count == 0:
        raise ValueError("there are no rows to fit a model on")


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-intensive data across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce this work into a few
    tasks. Uses one partition per core or one per input file, whichever gives more.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, len(rows.inputFiles())), *keys)


def balanced(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition evenly by a unique key, unless there are enough rows to saturate every core."""
    spark = rows.sparkSession
    if row_count > TASK_ROWS * spark.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(task_count(spark, row_count), key)


def dealt_by_task(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition with ``task`` as the partition ID to avoid hash collisions between tasks."""
    return rows.repartitionById(min(max(1, tasks), _MAX_PARTITIONS), "task")


def group_by_task(rows: DataFrame, tasks: int, *within: str) -> GroupedData:
    """Group rows by ``task`` ID and any additional keys in ``within``."""
    return dealt_by_task(rows, tasks).groupBy("task", *within)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def as_dicts(df: DataFrame, limit: int = 10_000) -> list[dict]:
    """Collect a summary table as a list of dicts for embedding in a report."""
    return [
        row.asDict(recursive=True) for row in collect_bounded(df, limit, "summary rows")
    ]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with the library code it depends on."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    A plain broadcast would pickle the value's class by reference only.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
