"""Best-fit bin packing in bulk-synchronous steps.

Each step range-sorts the pending pieces and the gaps (free space in sequences) together by
descending size. Assignment then reduces to bracket matching: a gap is an opening bracket, a piece is
a closing bracket, and each piece matches the smallest gap that fits it and is not taken by a larger
piece. A distributed prefix sum computes each bracket's depth, and adjacent brackets at the same
depth are paired, so pieces competing for a gap are assigned in rank order. The gaps then shrink, and
unmatched pieces carry over to the next step.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lag,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
)

from sheafline.functions.constants import constant_array
from sheafline.llm.frames import estimate_rows_per_partition, materialize, union_all
from sheafline.operators.bounded import create_local_dataframe


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows contiguously by ``length``, assigning each a ``sequence_id`` and an ``offset``.

    Lengths must be between 1 and ``capacity``. All columns are carried through every step and used
    to break ties, so keep rows narrow. Existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are placed separately, and empty input produces empty output. Only counts by size
    are collected to the driver.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Each state row is a pending piece, a placed piece with its sequence, or a sequence's gap.
    null_sequence_id = lit(None).cast("bigint").alias("sequence_id")
    size = col("length").cast("bigint").alias("size")
    row_id = monotonically_increasing_id().alias("copy")
    state = materialize(
        pieces.select(struct("*").alias("piece"), size, null_sequence_id, row_id)
    )
    states, num_sequences = [state], 0
    while True:
        pending = state.filter("sequence_id IS NULL")
        gaps = state.filter("piece IS NULL")
        piece_counts, gap_counts = _compute_size_histograms(state, capacity)
        if not piece_counts.any():
            break
        min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        num_new_sequences = _count_min_new_sequences(piece_counts, gap_counts)
        new_sequences = spark.range(
            num_sequences, num_sequences + num_new_sequences
        ).selectExpr("id AS sequence_id", f"bigint({capacity}) AS size")
        gaps = union_all([gaps.filter(col("size") >= min_size), new_sequences])
        gap_counts[capacity] += num_new_sequences
        range_id = _assign_range_partitions(
            spark, piece_counts, _count_slots(gap_counts, max_size)
        )
        state = materialize(
            _update_packing_state(
                _match_pieces_to_slots(
                    pending, _split_gaps_into_slots(gaps, max_size), range_id
                )
            )
        )
        states.append(state)
        num_sequences += num_new_sequences
    placed = union_all(states).dropna(subset=["piece", "sequence_id"])
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "piece")
    end_offset = F.sum("size").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = placed.withColumn("offset", end_offset - col("size"))
    return placed.select("piece.*", "sequence_id", "offset")


def _compute_size_histograms(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size."""
    size = when(col("size").between(1, capacity), col("size"))
    unmatched = state.filter("piece IS NULL OR sequence_id IS NULL")
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in (
        unmatched.groupBy(isnull("piece"), size).count().collect()
    ):
        if size is None:
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        counts[int(is_gap), size] = count
    return counts


def _count_min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces.

    Pieces of at least a given size fit only in gaps of at least that size, which gives a bound by
    both volume and count. The bound guarantees a slot for every piece of the largest size, so each
    step makes progress.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lower_bound = 0
    for size in np.flatnonzero(piece_counts):
        excess_volume = (piece_counts[size:] - gap_counts[size:]) @ sizes[size:]
        excess_count = piece_counts[size:].sum() - gap_counts[size:] @ (
            sizes[size:] // size
        )
        lower_bound = max(
            lower_bound,
            -(-excess_volume // capacity),
            -(-excess_count // (capacity // size)),
        )
    return int(lower_bound)


def _split_gaps_into_slots(gaps: DataFrame, max_piece_size: int) -> DataFrame:
    """Split gaps that fit the largest piece multiple times, so small pieces pack in fewer steps."""
    extra_slots = greatest(lit(0), floor(col("size") / max_piece_size) - 1).cast("int")
    slot_sizes = array_append(
        array_repeat(lit(max_piece_size).cast("bigint"), extra_slots),
        col("size") - extra_slots * max_piece_size,
    )
    return gaps.select("sequence_id", explode(slot_sizes).alias("size"))


def _count_slots(gap_counts: np.ndarray, max_piece_size: int) -> np.ndarray:
    """Return the size histogram of the slots ``_split_gaps_into_slots`` produces for these gaps."""
    sizes = np.arange(len(gap_counts))
    extra_slots = np.maximum(0, sizes // max_piece_size - 1)
    slot_counts = np.bincount(
        sizes - extra_slots * max_piece_size, gap_counts, len(gap_counts)
    )
    slot_counts[max_piece_size] += extra_slots @ gap_counts
    return slot_counts


def _assign_range_partitions(
    spark: SparkSession, piece_counts: np.ndarray, slot_counts: np.ndarray
) -> Column:
    """Build a range partition id that orders rows by descending size, with slots before pieces.

    Boundaries come from the histograms, so no sampling is needed. Frequent sizes span several ranges.
    """
    counts = np.column_stack([slot_counts, piece_counts])[::-1].ravel()
    ranges_per_key = np.ceil(
        counts / estimate_rows_per_partition(spark, counts.sum())
    ).astype(int)
    skewed_keys = np.flatnonzero(ranges_per_key > 1)
    map_arrays = (
        constant_array(values.tolist(), "bigint")
        for values in (skewed_keys, ranges_per_key[skewed_keys])
    )
    sort_key = 2 * (len(piece_counts) - 1 - col("size")) + _select_by_row_kind(
        gap=0, piece=1
    )
    num_ranges = coalesce(map_from_arrays(*map_arrays)[sort_key], lit(1))
    return sort_key * int(ranges_per_key.max()) + pmod(
        F.hash("sequence_id", "copy"), num_ranges
    )


def _match_pieces_to_slots(
    pending: DataFrame, slots: DataFrame, range_id: Column
) -> DataFrame:
    """Return all slots and pieces, assigning each matched piece its slot's ``sequence_id``."""
    depth_delta = _select_by_row_kind(gap=1, piece=-1)
    brackets = union_all([pending, slots]).withColumns(
        {"step": depth_delta, "range": range_id}
    )
    range_ids, range_totals = zip(
        *sorted(brackets.groupBy("range").sum("step").collect())
    )
    start_depths = zip(range_ids, itertools.accumulate(range_totals, initial=0))
    start_depths = create_local_dataframe(
        pending.sparkSession, start_depths, "range bigint, before bigint"
    )
    rank = row_number().over(
        Window.partitionBy("range").orderBy("sequence_id", "piece")
    )
    depth = col("before") + rank * depth_delta + _select_by_row_kind(gap=0, piece=1)
    brackets = brackets.join(broadcast(start_depths), "range").withColumn(
        "depth", depth
    )
    # Each size has at most one slot and one piece per depth, so the window partitions stay small.
    slot_sequence_id = lag("sequence_id").over(
        Window.partitionBy("depth").orderBy("range")
    )
    return brackets.withColumn("sequence_id", coalesce("sequence_id", slot_sequence_id))


def _update_packing_state(matched: DataFrame) -> DataFrame:
    """Return the next state: all pieces, plus the remaining capacity of each sequence."""
    # Emit each row twice: once as a piece (if it is one), and once to update its sequence's capacity.
    stack_expr = "stack(2, piece, copy, if(step < 0, size, 0), NULL, NULL, size * step)"
    stacked = matched.selectExpr("sequence_id", f"{stack_expr} AS (piece, copy, size)")
    aggregated = stacked.groupBy("piece", "copy", "sequence_id").agg(
        F.sum("size").alias("size")
    )
    return aggregated.filter("size > 0")


def _select_by_row_kind(gap: int, piece: int) -> Column:
    return when(isnull("piece"), gap).otherwise(piece)
