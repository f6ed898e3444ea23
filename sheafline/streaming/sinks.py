"""Exactly-once Parquet sinks that tolerate any number of stream restarts.

Each run processes the available input files and then stops. Rerunning with the same output
directory resumes from its checkpoint.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sheafline.sources.outputs import OutputStore
from sheafline.sources.storage import (
    cached,
    claim_output_path,
    list_committed_tables,
    read_text,
    write_text,
)

_POLL_SECONDS = 5


def append_stream(
    stream_df: DataFrame, outputs: OutputStore, name: str
) -> tuple[DataFrame, dict[str, int]]:
    """Append the stream to a Parquet table; return the table and observed counts across all runs.

    The table's commit log hides files written by incomplete batches.
    """
    counts = _process_available_data(
        stream_df.writeStream.format("parquet").option("path", outputs.path(name)),
        outputs,
        name,
    )
    return (
        stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            outputs.path(name)
        ),
        counts,
    )


def append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    outputs: OutputStore,
    name: str,
) -> DataFrame:
    """Transform each micro-batch, append the result to a Parquet table, and return the table.

    Each batch writes its own partition directory, which is overwritten if the batch is replayed.
    """
    spark = stream_df.sparkSession
    table_path = outputs.path(name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = claim_output_path(spark, f"{table_path}/batch={batch_id}")
        transform(batch_df).write.parquet(batch_path, mode="overwrite")

    _process_available_data(
        stream_df.writeStream.foreachBatch(write_batch), outputs, name
    )
    if batch_dirs := list_committed_tables(spark, table_path):
        return spark.read.parquet(
            *(f"{table_path}/{batch_dir}" for batch_dir in batch_dirs)
        )
    return transform(spark.createDataFrame([], stream_df.schema))


def upsert_stream(
    aggregated_df: DataFrame, keys: Sequence[str], outputs: OutputStore, name: str
) -> DataFrame:
    """Upsert the updated groups of a streaming aggregate into a Parquet table and return the table.

    Parquet cannot be updated in place, so batches alternate between two copies of the table. Each
    batch reads the previous batch's copy and overwrites the other, leaving its input intact for a
    replay after a restart. The ``CURRENT`` file next to the copies points to the one to read.
    """
    spark = aggregated_df.sparkSession
    copy_paths = [
        claim_output_path(spark, outputs.path(f"{name}/copy_{index}"))
        for index in (0, 1)
    ]
    schema = aggregated_df.schema
    pointer_path = claim_output_path(spark, outputs.path(f"{name}/CURRENT"))

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        with cached(updates_df) as merged_df:
            if batch_id > 0:
                previous_path = copy_paths[(batch_id - 1) % 2]
                existing_df = updates_df.sparkSession.read.schema(schema).parquet(
                    previous_path
                )
                merged_df = merged_df.unionByName(
                    existing_df.join(updates_df, list(keys), "left_anti")
                )
            merged_df.write.parquet(copy_paths[batch_id % 2], mode="overwrite")
        write_text(spark, pointer_path, f"copy_{batch_id % 2}")

    _process_available_data(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        outputs,
        name,
    )
    if current_copy := read_text(spark, pointer_path):
        return spark.read.schema(schema).parquet(outputs.path(f"{name}/{current_copy}"))
    return spark.createDataFrame([], schema)


def _process_available_data(
    writer: DataStreamWriter, outputs: OutputStore, name: str
) -> dict[str, int]:
    """Process all available input and return the observed counts summed over all runs so far.

    Counts are stored per batch in the checkpoint directory, so a replayed batch is counted once.
    """
    checkpoint_path = outputs.path(f"checkpoints/{name}")
    metrics_path = f"{checkpoint_path}/observed.json"
    observed_metrics = json.loads(read_text(outputs.spark, metrics_path) or "{}")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        # recentProgress only retains the latest batches, so poll for metrics while the query runs.
        is_done = False
        while not is_done:
            is_done = query.awaitTermination(_POLL_SECONDS)
            recent_metrics = {
                f"{progress.batchId} {key}": row.asDict()
                for progress in query.recentProgress
                for key, row in progress.observedMetrics.items()
            }
            if recent_metrics.keys() - observed_metrics.keys():
                observed_metrics = recent_metrics | observed_metrics
                write_text(outputs.spark, metrics_path, json.dumps(observed_metrics))
    finally:
        query.stop()
    counts = Counter()
    for batch_counts in observed_metrics.values():
        counts.update(batch_counts)
    return dict(counts)
