"""Distributed scoring for forests that are too large to broadcast.

The top levels of the first tree partition the rows into *regions*. Rows in the same region tend to
follow the same paths in the other trees too, so each task receives a contiguous range of regions
and only the subtree parts reachable from them. Each row is shuffled once, regardless of the number
of trees. A task holds its rows' slots and one part at a time in memory, and skewed regions are
split across several tasks.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from sheafline.models.trees.nodes import (
    RowLocator,
    ForestScorer,
    depth_first_order,
    paths_to,
    tree_numbers,
)
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators import bounded
from sheafline.operators.matrices import (
    PACKED_SCHEMA,
    coalesce_batches,
    pack_compressed,
    positions_by_key,
    to_matrix,
    unpack_value,
)
from sheafline.sources.storage import LARGE_ROW_PARQUET_OPTIONS, scratch_table

_POINT = "_point"

# A row's slots take only a few bytes, so a task can hold this multiple of the usual row limit.
_WORK_UNITS_PER_TASK = 4

# Record kinds, in the order a task receives them.
_SLOTS, _NODES, _ROWS = range(3)


def predict_by_routing(
    rows: DataFrame,
    name: str,
    drop: Sequence[str],
    candidates: SplitCandidates,
    top: np.ndarray,
    parts: np.ndarray,
    subtrees: DataFrame,
    walker_of: Callable[[np.ndarray], ForestScorer],
) -> DataFrame:
    """Add predictions as column ``name`` and remove the ``drop`` columns.

    The remaining arguments describe the model and come from a ``Forest``.
    """
    spark = rows.sparkSession
    top_scorer = walker_of(top)
    leaves = top_scorer.ends()
    keys = top["key"][leaves]
    units = top_scorer.units[leaves]
    paths = paths_to(top, top["key"][leaves])
    leaf_parts = parts[leaves]
    first_tree = top[tree_numbers(top["key"]) == 0]
    first_tree_scorer = walker_of(first_tree)

    def assign_regions(slots: np.ndarray) -> np.ndarray:
        return first_tree_scorer.follow(slots, np.arange(len(slots)), 0)

    input_df = rows.withColumn(_POINT, candidates.point()).drop(name, *drop)
    input_df = input_df.withColumn(name, lit(None).cast("double"))
    batches_df = _materialize_batches(input_df, candidates, assign_regions)
    sizes, slot_masks = _compute_region_stats(batches_df, len(first_tree), candidates)
    order = depth_first_order(first_tree["key"])
    starts = np.zeros_like(sizes)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    row_count = max(1, int(sizes.sum()))
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(
        row_count / (num_cores * _WORK_UNITS_PER_TASK * bounded.TASK_ROWS)
    )
    num_tasks = min(num_waves * num_cores, bounded.task_count(spark, row_count))
    task_size = math.ceil(row_count / num_tasks)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, packed, table in _lines(batches):
            slots = unpack_value(packed)
            table = pa.ipc.open_stream(table).read_all()
            regions = assign_regions(slots)
            offsets = starts[regions] + np.random.default_rng(batch_id).integers(
                sizes[regions]
            )
            for task, indices in positions_by_key(
                (offsets // task_size).astype(np.int32)
            ):
                yield pack_compressed(
                    slots[indices], task=task, kind=_SLOTS, number=batch_id
                )
                record = (
                    [task],
                    [_ROWS],
                    [batch_id],
                    [_serialize_table(table.take(indices))],
                )
                yield pa.record_batch(
                    list(record), ["task", "kind", "number", "packed"]
                )

    def strip_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, packed, task_ids in _lines(batches):
            nodes = unpack_value(packed)
            yield pack_compressed(
                walker_of(nodes).stripped(nodes), part=part, by=np.int32(task_ids)
            )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves_by_part = dict(positions_by_key(leaf_parts))
        for (_, kind), records in itertools.groupby(_lines(batches), itemgetter(0, 1)):
            if kind == _SLOTS:
                slots, pending_indices = _deduplicate_slots(
                    np.concatenate([unpack_value(record[-1]) for record in records])
                )
                locator = RowLocator(slots, candidates)
                totals = np.zeros(len(slots), np.int64)
                for leaf in leaves_by_part.get(-1, ()):
                    totals[locator.positions(paths[[leaf]])] += units[leaf]
            elif kind == _NODES:
                for *_, part, packed in records:
                    scorer = walker_of(nodes := unpack_value(packed))
                    roots = np.searchsorted(nodes["key"], keys[leaves_by_part[part]])
                    for root, leaf in zip(roots, leaves_by_part[part]):
                        if len(matched := locator.positions(paths[[leaf]])):
                            totals[matched] += scorer.units.take(
                                scorer.follow(slots, matched, root)
                            )
            else:
                for *_, packed in records:
                    table = pa.ipc.open_stream(packed).read_all()
                    indices, pending_indices = np.split(pending_indices, [len(table)])
                    predictions = pa.array(first_tree_scorer.mean(totals[indices]))
                    yield from table.set_column(
                        table.num_columns - 1, name, predictions
                    ).to_batches()

    task_parts = [np.empty((0, 2), np.int64)]
    for task in range(num_tasks):
        region_mask = (
            (sizes > 0)
            & (starts < (task + 1) * task_size)
            & (starts + sizes > task * task_size)
        )
        part_ids = np.unique(
            leaf_parts[
                _find_reachable_paths(slot_masks[region_mask], paths, candidates)
            ]
        )
        task_parts.append(np.column_stack([np.full(len(part_ids), task), part_ids]))
    task_parts = pa.table(
        [*np.concatenate(task_parts).T.astype(np.int32, order="C")], ["task", "part"]
    )
    part_tasks_df = (
        spark.createDataFrame(task_parts)
        .groupBy("part")
        .agg(collect_list("task").alias("by"))
    )
    replicas_df = subtrees.join(broadcast(part_tasks_df), "part")
    replicas_df = replicas_df.mapInArrow(
        strip_subtrees, f"part bigint, by array<int>, {PACKED_SCHEMA}"
    )
    replicas_df = replicas_df.select(explode("by"), lit(_NODES), "part", "packed")
    schema = f"task int, kind bigint, number bigint, {PACKED_SCHEMA}"
    routed_df = batches_df.select("batch", "packed", "rows").mapInArrow(
        route_rows, schema
    )
    partitioned_df = bounded.dealt_by_task(routed_df.union(replicas_df), num_tasks)
    sorted_df = partitioned_df.sortWithinPartitions("task", "kind", "number")
    return sorted_df.mapInArrow(score_partition, input_df.drop(_POINT).schema)


def _materialize_batches(
    rows: DataFrame,
    candidates: SplitCandidates,
    assign_regions: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Materialize one row per ``batch`` ID, with its ``rows``, ``packed`` slots and ``regions``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            slots = candidates.slots(to_matrix(batch[_POINT]))
            regions = [
                {
                    "region": region,
                    "seen": np.bincount(slots[idx].flat).nonzero()[0],
                    "size": len(idx),
                }
                for region, idx in positions_by_key(assign_regions(slots))
            ]
            yield pack_compressed(
                slots,
                rows=_serialize_table(batch.drop_columns(_POINT)),
                regions=regions,
            )

    regions_ddl = (
        "regions array<struct<region: bigint, seen: array<bigint>, size: bigint>>"
    )
    packed_df = rows.mapInArrow(
        pack_batches, f"rows binary, {regions_ddl}, {PACKED_SCHEMA}"
    )
    return scratch_table(
        packed_df.withColumn("batch", monotonically_increasing_id()),
        **LARGE_ROW_PARQUET_OPTIONS,
    )


def _compute_region_stats(
    batches_df: DataFrame, count: int, candidates: SplitCandidates
) -> tuple[np.ndarray, np.ndarray]:
    """Return each region's row count and a mask of the slots that occur in it."""
    slots_df = batches_df.select(inline("regions")).withColumn("slot", explode("seen"))
    first_slot_size = F.sum(
        when(col("slot") == col("seen")[0], col("size")).otherwise(0)
    )
    stats = slots_df.groupBy("region", "slot").agg(first_slot_size).toArrow()
    regions, slots, row_counts = (column.to_numpy() for column in stats.columns)
    slot_masks = np.zeros((count, len(candidates.slot_columns)), bool)
    slot_masks[regions, slots] = True
    return np.bincount(regions, row_counts, count).astype(np.int64), slot_masks


def _find_reachable_paths(
    slot_masks: np.ndarray, paths: np.ndarray, candidates: SplitCandidates
) -> np.ndarray:
    """Return a mask of the paths for which some region has a matching slot at every branch."""
    is_reachable = np.zeros(len(paths), bool)
    starts = candidates.column_starts
    columns = candidates.slot_columns
    for slot_mask in slot_masks:
        prefix_sums = np.cumsum(np.append(0, slot_mask))
        cumulative_counts = prefix_sums[1:] - prefix_sums[starts[columns]]
        left = np.where(columns < len(candidates.numbers), cumulative_counts, slot_mask)
        right = np.diff(prefix_sums[starts])[columns] - left
        is_reachable |= np.append(np.column_stack([left, right]) > 0, True)[paths].all(
            axis=1
        )
    return is_reachable


def _deduplicate_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``slots`` and the inverse indices that reconstruct the input."""
    order = np.lexsort(slots.T)
    sorted_slots = slots[order]
    inverse_indices = np.empty_like(order)
    is_new = np.append(True, (sorted_slots[1:] != sorted_slots[:-1]).any(axis=1))
    inverse_indices[order] = np.cumsum(is_new) - 1
    return sorted_slots[is_new], inverse_indices


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one row at a time."""
    for batch in batches:
        for record in zip(*batch.columns):
            yield tuple(value.as_py() for value in record)
