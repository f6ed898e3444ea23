"""Shared storage utilities and intermediate results that survive executor loss."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, to_json

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default Parquet buffers 100 rows before checking their size; readers may load a full row group.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheafline-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder, truncating its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the driver exits."""
    path = f"{get_shared_folder(spark)}/sheafline/scratch/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def scratch_table(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table in shared storage, deleted on exit.

    This is slower to write than a checkpoint, but gives Spark accurate size statistics. A
    checkpoint inherits its plan's size estimate, which an iterative self-join squares each time.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return a ``scratch_table`` and a small aggregate metric observed during the write."""
    observation = Observation()
    metric_json = to_json(array(metric)).alias("value")
    table = scratch_table(rows.observe(observation, metric_json))
    # The observation may be late or missing, and is dropped if Spark optimises away an empty plan.
    observed = observation._jo.getRowOrEmpty()
    has_metric = observed.isDefined() and observed.get().length() > 0
    value = observed.get().get(0) if has_metric else table.agg(metric_json).first()[0]
    return table, json.loads(value)[0]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker; an interrupted write leaves none."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{table_path}/_SUCCESS")
    return fs.exists(marker_path)


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the committed tables in the folder, sorted alphabetically."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if is_committed(spark, f"{folder}/{name}"))


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return the path after checking that it is unused or holds a previous job output.

    A sibling marker file flags the path as a job output, so unrelated data is never overwritten.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    marker_path = f"{folder or '.'}/.{name}.published"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(_resolve_hadoop_path(spark, marker_path)[1]):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} was not published by a job and will not be replaced"
            )
        write_text(spark, marker_path, "")
    return path


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a short hash of a file's or folder's metadata, without reading its contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
