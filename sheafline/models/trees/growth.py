"""Distributed tree training: split large nodes using shuffled histograms, small ones locally."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, shiftrightunsigned, xxhash64

from sheafline.models.trees.examples import ExampleSelector, TreeSettings, to_examples
from sheafline.models.trees.forest import Forest
from sheafline.models.trees.nodes import (
    FIRST_ROOT,
    RowLocator,
    depths,
    depth_first_order,
    merged,
    paths_to,
    tree_numbers,
)
from sheafline.models.trees.splits import LEAF, SplitCandidates, leaves
from sheafline.operators import bounded
from sheafline.operators.matrices import (
    PACKED_SCHEMA,
    Blocks,
    pack,
    pack_compressed,
    packed_blocks,
    positions_by_key,
    slices,
    unpack,
)
from sheafline.sources.storage import (
    LARGE_ROW_PARQUET_OPTIONS,
    materialize,
    scratch_table,
)

_HISTOGRAM_SCHEMA = "key bigint, sums binary"

# Aggregate up to this many histograms on the driver to avoid a shuffle for that level.
_HISTOGRAMS_IN_ONE_PLACE = 256

# A task accumulates its blocks' histograms and flushes them once they exceed this size.
_HISTOGRAM_BYTES = 128 << 20

# Below this many rows, building a node's subtree in one task is faster than another Spark pass.
_MIN_PASS_ROWS = 20_000

# Examples are compact, so a task may hold this many times the usual number of rows.
_WORK_UNITS_PER_TASK = 3

# Subtrees of equal weight differ in cost; several tasks per core mitigate the skew.
_TASKS_PER_CORE = 4

# Sample sizes for estimating row overlap between nodes. They affect load balancing, not results.
_SAMPLES_PER_WORK_UNIT = 512
_MAX_SAMPLE_ROWS = 250_000
_MIN_NODE_SAMPLES = 8


def grow_forest(
    rows: DataFrame, key: str, candidates: SplitCandidates, settings: TreeSettings
) -> Forest:
    """Train squared-error regression trees on the rows used to fit the split candidates."""
    with training_blocks(rows, key, candidates) as blocks:
        return grow_on_blocks(blocks, candidates, settings)


def training_blocks(
    rows: DataFrame, key: str, candidates: SplitCandidates
) -> AbstractContextManager[Blocks]:
    """Pack the training rows into blocks that can be reused across forests."""
    point = candidates.point(candidates.target, shiftrightunsigned(xxhash64(key), 11))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return packed_blocks(rows, key, point, candidates.row_count, max_tasks=cores)


def grow_on_blocks(
    blocks: Blocks, candidates: SplitCandidates, settings: TreeSettings
) -> Forest:
    """Train a forest. Tasks write subtrees directly to a table; only aggregates are collected."""
    top, small_nodes = _split_large_nodes(blocks, candidates, settings)
    task_ids = _assign_nodes_to_tasks(
        blocks, candidates, top, small_nodes, settings.max_depth
    )
    _, part_ids = np.unique(
        task_ids * FIRST_ROOT + tree_numbers(small_nodes["key"]), return_inverse=True
    )
    parts = np.full(len(top), -1)
    parts[np.searchsorted(top["key"], small_nodes["key"])] = part_ids
    parts_df = _grow_subtrees(
        blocks, candidates, settings, top, small_nodes, task_ids, part_ids
    )
    parts_df = scratch_table(parts_df, **LARGE_ROW_PARQUET_OPTIONS)

    gains_df = parts_df.select(
        "tree", "size", posexplode("gains").alias("feature", "gain")
    )
    sums = gains_df.groupBy("tree", "feature").sum("gain", "size").toArrow()
    trees, features, gain_sums, sizes = (column.to_numpy() for column in sums.columns)
    gains = np.zeros((settings.trees, len(candidates.feature_names)))
    gains[trees, features] = gain_sums
    for tree, indices in positions_by_key(tree_numbers(top["key"])):
        gains[tree] += _gains_by_feature(top[indices], candidates)
    node_count = len(top) - len(small_nodes) + int(sizes[features == 0].sum())
    subtrees_df = parts_df.select("part", "packed")
    return Forest(
        candidates, top, parts, subtrees_df, node_count, gains, settings.max_depth
    )


def _split_large_nodes(
    blocks: Blocks, candidates: SplitCandidates, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Split the nodes that are too large for a single task, with one pass per level.

    Only the smaller sibling's histogram is computed; the other is derived by subtracting it from
    the parent's. Returns all nodes built so far and the subset that can still be split.
    """
    row_count = candidates.row_count
    task_rows = bounded.rows_per_task(
        blocks.frame.sparkSession, row_count * settings.trees
    )
    task_rows = max(task_rows, min(_MIN_PASS_ROWS, bounded.TASK_ROWS))
    top = leaves(
        FIRST_ROOT + np.arange(settings.trees),
        row_count,
        row_count * candidates.target_mean,
    )
    level = top
    scan_nodes = top
    small_nodes = []
    parents_df = None
    while True:
        splittable = level[settings.may_split(level)]
        is_large = splittable["weight"] > task_rows
        small_nodes.append(splittable[~is_large])
        if not is_large.any():
            return top, np.concatenate(small_nodes)
        large_keys = splittable["key"][is_large]
        scan_nodes = scan_nodes[np.isin(scan_nodes["key"] // 2, large_keys // 2)]
        histograms_df = _build_node_histograms(
            blocks, candidates, settings, top, scan_nodes["key"]
        )
        if parents_df is not None:
            histograms_df = histograms_df.union(
                parents_df.selectExpr("key", "sums", "key AS family")
            )
        choose_splits = partial(_choose_splits, candidates=candidates, keys=large_keys)
        if len(level) * blocks.count <= _HISTOGRAMS_IN_ONE_PLACE:
            splits = pa.Table.from_batches(choose_splits([histograms_df.toArrow()]))
            parents_df = histograms_df.sparkSession.createDataFrame(splits).coalesce(1)
        else:
            by_parent_df = histograms_df.repartition(
                min(len(large_keys), blocks.count), "family"
            )
            parents_df = materialize(
                by_parent_df.mapInArrow(
                    choose_splits, f"{_HISTOGRAM_SCHEMA}, {PACKED_SCHEMA}"
                )
            )
            splits = parents_df.select("packed").toArrow()
        nodes = np.concatenate(list(unpack([splits])))
        top = merged(top, nodes)
        level = nodes[~np.isin(nodes["key"], large_keys)]
        siblings = level.reshape(-1, 2)
        scan_nodes = siblings[
            np.arange(len(siblings)), siblings["weight"].argmin(axis=1)
        ]


def _build_node_histograms(
    blocks: Blocks,
    candidates: SplitCandidates,
    settings: TreeSettings,
    top: np.ndarray,
    keys: np.ndarray,
) -> DataFrame:
    """Build per-task partial histograms for each node, with its parent's key as ``family``.

    Block and node counts both scale with the row count, so each task pre-aggregates its blocks.
    """
    paths = paths_to(top, keys)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for points in unpack(batches):
            selector = ExampleSelector(to_examples(points, candidates), candidates)
            for resample in selector.resamples(keys, paths, settings):
                sums = resample.histograms(candidates)
                for node in np.flatnonzero(sums[0].any(axis=1)):
                    totals[resample.keys[node]] += sums[:, node]
                if len(totals) * sums[:, 0].nbytes > _HISTOGRAM_BYTES:
                    yield from _flush_histograms(totals)
        yield from _flush_histograms(totals)

    return blocks.frame.mapInArrow(aggregate_partition, _HISTOGRAM_SCHEMA).selectExpr(
        "*", "key DIV 2 AS family"
    )


def _flush_histograms(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the buffered histograms as record batches, removing them from ``totals``."""
    for keys in slices(list(totals)):
        yield pa.record_batch(
            {"key": keys, "sums": [totals.pop(key).tobytes() for key in keys]}
        )


def _choose_splits(
    batches: Iterable[pa.RecordBatch], candidates: SplitCandidates, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each key, yield the merged histogram and the split node packed with its children."""
    totals = defaultdict(float)
    for batch in batches:
        for key, sums in zip(batch["key"].to_pylist(), batch["sums"].to_pylist()):
            totals[key] += np.frombuffer(sums).reshape(2, 1, -1)
    for key in keys.tolist():
        if key // 2 in totals and key not in totals:
            totals[key] = totals[key // 2] - totals[key ^ 1]
        if key in totals:
            nodes = candidates.best_splits(np.array([key]), totals[key].copy())
            yield pack(np.concatenate(nodes), key=key, sums=totals[key].tobytes())


def _grow_subtrees(
    blocks: Blocks,
    candidates: SplitCandidates,
    settings: TreeSettings,
    top: np.ndarray,
    nodes: np.ndarray,
    task_ids: np.ndarray,
    part_ids: np.ndarray,
) -> DataFrame:
    """Shuffle each task's rows to it once and build its subtrees locally, one part per tree."""
    keys = nodes["key"].copy()
    paths = paths_to(top, keys)
    nodes_by_task = [indices for _, indices in positions_by_key(task_ids)]

    def route_rows(points: np.ndarray) -> Iterator[pa.RecordBatch]:
        examples = to_examples(points, candidates)
        selector = ExampleSelector(examples, candidates)
        for task, indices in enumerate(nodes_by_task):
            if len(rows := selector.positions(paths[indices])):
                yield pack_compressed(examples.take(rows), task=np.int32(task))

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        examples = np.concatenate([*unpack([table])])
        task_nodes = nodes_by_task[table["task"][0].as_py()]
        # Sort to fix the summation order, so the trees do not depend on the shuffle order.
        selector = ExampleSelector(
            examples.take(np.argsort(examples["seed"])), candidates
        )
        for part, positions in positions_by_key(part_ids[task_nodes]):
            indices = task_nodes[positions]
            resamples = selector.resamples(keys[indices], paths[indices], settings)
            levels = (
                level
                for sample in resamples
                for level in sample.grow(candidates, settings)
            )
            part_nodes = merged(nodes[indices], *levels)
            tree = tree_numbers(keys[indices])[0]
            gains = _gains_by_feature(part_nodes, candidates)
            yield pack_compressed(
                part_nodes, part=part, tree=tree, size=len(part_nodes), gains=gains
            )

    grouped = bounded.group_by_task(
        blocks.map(route_rows, f"task int, {PACKED_SCHEMA}"), len(nodes_by_task)
    )
    schema = (
        f"part bigint, tree bigint, size bigint, gains array<double>, {PACKED_SCHEMA}"
    )
    return grouped.applyInArrow(grow_subtrees, schema)


def _assign_nodes_to_tasks(
    blocks: Blocks,
    candidates: SplitCandidates,
    top: np.ndarray,
    nodes: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Assign each node a task ID, balancing load while keeping each task's rows within memory.

    Nodes from different trees with largely overlapping rows are co-located in one task, so those
    rows are shuffled to it only once.
    """
    weights = nodes["weight"].astype(np.float64)
    capacity = weights.sum() / blocks.frame.sparkSession.sparkContext.defaultParallelism
    if candidates.row_count <= bounded.TASK_ROWS or not len(nodes):
        return (np.cumsum(weights) - weights) // capacity
    # Each row is processed once per remaining level of its node's subtree.
    costs = weights * (max_depth - depths(nodes["key"]))
    capacity *= costs.sum() / weights.sum()
    samples = _sample_slots(blocks, candidates)
    locator = RowLocator(samples, candidates)
    node_samples = [
        locator.positions(path) for path in paths_to(top, nodes["key"])[:, None]
    ]
    # Rank each sample by the first node that contains it, then order nodes by median sample rank.
    ranks = np.zeros(len(samples))
    for rank, node in reversed([*enumerate(depth_first_order(nodes["key"]))]):
        ranks[node_samples[node]] = rank
    median_ranks = [
        np.median(ranks[indices]) if len(indices) else -1 for indices in node_samples
    ]

    task_ids = np.zeros(len(nodes), np.int64)
    sample_tasks = np.full(len(samples), -1)
    task, task_cost, task_rows = 0, 0.0, 0.0
    for node in np.argsort(median_ranks, kind="stable"):
        indices, weight = node_samples[node], weights[node]
        new_rows = weight * (
            (sample_tasks[indices] != task).mean()
            if len(indices) >= _MIN_NODE_SAMPLES
            else 1
        )
        is_full = task_rows + new_rows > _WORK_UNITS_PER_TASK * bounded.TASK_ROWS
        if task_cost and (is_full or task_cost >= capacity / _TASKS_PER_CORE):
            task = task + 1
            task_cost = 0.0
            task_rows = 0.0
            new_rows = weight
        task_ids[node] = sample_tasks[indices] = task
        task_cost = task_cost + costs[node]
        task_rows = task_rows + new_rows
    return task_ids


def _sample_slots(blocks: Blocks, candidates: SplitCandidates) -> np.ndarray:
    """Collect the slots of a bounded sample of rows, taken at a fixed stride from every block."""
    stride = 1 + max(
        bounded.TASK_ROWS // _SAMPLES_PER_WORK_UNIT,
        candidates.row_count // _MAX_SAMPLE_ROWS,
    )
    sample_df = blocks.map(
        lambda points: [pack(candidates.slots(points[::stride]))], PACKED_SCHEMA
    )
    return np.concatenate([*unpack([sample_df.toArrow()])])


def _gains_by_feature(nodes: np.ndarray, candidates: SplitCandidates) -> np.ndarray:
    """Return the nodes' total squared error reduction per feature."""
    splits = nodes[nodes["slot"] != LEAF]
    features = candidates.slot_features[splits["slot"]]
    return np.bincount(features, splits["gain"], len(candidates.feature_names)).astype(
        float
    )
