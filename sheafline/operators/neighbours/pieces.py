"""Helpers for per-cell steps that shuffle packed arrays instead of one row per point.

A point is identified by its *address*: the cell number in the high bits, and the point's rank
within the cell in the low bits.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheafline.operators import bounded
from sheafline.operators.matrices import (
    PACKED_SCHEMA,
    pack_compressed,
    positions_by_key,
    unpack,
)

# A piece is a packed array keyed by its target cell (``task``) and a ``run`` of that cell's points.
PIECE_SCHEMA = f"task int, kind bigint, run bigint, {PACKED_SCHEMA}"
RUN_POINTS = 1 << 14
CELL_POINTS = 1 << 32

# Piece kinds, numbered so that a cell's local arrays sort before those sent by other cells.
IDS, POINTS, LINKS, VALUES, QUESTIONS, ANSWERS = range(6)

Batches = Iterator[pa.RecordBatch]
LocalArrays = dict[int, np.ndarray]
IncomingArrays = Iterator[tuple[int, np.ndarray]]


def as_records(**fields: np.ndarray) -> np.ndarray:
    """Build a structured array from fields of equal length."""
    dtype = [(name, values.dtype, values.shape[1:]) for name, values in fields.items()]
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_incoming(arrivals: IncomingArrays) -> Iterator[np.ndarray]:
    """Concatenate incoming arrays into batches that are a few runs long."""
    buffer, size = [], 0
    for _, array in arrivals:
        buffer.append(array)
        if (size := size + len(array)) >= 2 * RUN_POINTS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def point_addresses(cell: int, run: int, positions: np.ndarray) -> np.ndarray:
    """Return the addresses of the points at the given positions in a run."""
    return cell * CELL_POINTS + run * RUN_POINTS + positions


def make_piece(cell: int, kind: int, run: int, array: np.ndarray) -> pa.RecordBatch:
    """Pack the array into a single ``PIECE_SCHEMA`` row."""
    return pack_compressed(array, task=np.int32(cell), kind=kind, run=run)


def route_records(kind: int, **fields: np.ndarray) -> Batches:
    """Build records from the fields and yield one piece per run addressed by the ``to`` field."""
    records = as_records(**fields)
    for run_key, positions in positions_by_key(fields["to"] // RUN_POINTS):
        cell, run = divmod(run_key, CELL_POINTS // RUN_POINTS)
        yield make_piece(cell, kind, run, records.take(positions))


def filter_by_kind(pieces: DataFrame, *kinds: int) -> DataFrame:
    """Return the pieces of the given kinds."""
    return pieces.filter(col("kind").isin(*kinds))


def for_each_cell(
    cells: int,
    step: Callable[[int, LocalArrays, IncomingArrays], Batches],
    pieces: DataFrame,
    schema: str = PIECE_SCHEMA,
) -> DataFrame:
    """Apply ``step`` to each cell, holding local arrays in memory and streaming incoming ones."""

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_pylist() for column in batch.columns[:3]), unpack([batch])
            )
        )
        for cell, cell_rows in itertools.groupby(rows, lambda row: row[0]):
            local_arrays, incoming = {}, iter(())
            for _, kind, run, array in cell_rows:
                if kind >= QUESTIONS:
                    incoming = itertools.chain(
                        [(run, array)], (row[2:] for row in cell_rows)
                    )
                    break
                local_arrays.setdefault(kind, []).append(array)
            local_arrays = {
                kind: np.concatenate(runs) for kind, runs in local_arrays.items()
            }
            yield from step(cell, local_arrays, incoming)

    sorted_df = bounded.dealt_by_task(pieces, cells).sortWithinPartitions(
        "task", "kind", "run"
    )
    return sorted_df.mapInArrow(process_partition, schema)
