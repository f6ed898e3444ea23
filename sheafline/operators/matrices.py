"""Convert between DataFrames and NumPy, and apply and aggregate matrix functions on executors."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from sheafline.operators import bounded
from sheafline.sources.storage import cached

# Schema for rows that each hold one serialized NumPy array.
PACKED_SCHEMA = "packed binary"
_BLOCK_SCHEMA = f"block bigint, {PACKED_SCHEMA}"

# Target rows per block. Smaller inputs still get a few blocks, for parallelism on a small machine.
BLOCK_ROWS = 250_000
_SMALL_BLOCK_COUNT = 8

# Rows passed to a function per call, to limit the memory used by wide temporary arrays.
_SLICE_ROWS = 1_024

# Small batches are coalesced to this size before they are partitioned.
_BATCH_BYTES = 8 << 20

# Number of array elements that fit in the CPU cache.
_CACHED_NUMBERS = 32_768

# Maximum number of partial results combined at one node of the aggregation tree.
_FAN_IN = 32

# Prefix of compressed arrays. Uncompressed arrays start with the ``.npy`` magic bytes.
_COMPRESSION_MAGIC = b"ZSTD"


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def pack(array: np.ndarray, **keys: object) -> pa.RecordBatch:
    """Serialize an array into a single-row batch, preceded by any key columns."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    columns = {**keys, "packed": buffer.getvalue()}
    return pa.record_batch({name: [value] for name, value in columns.items()})


def pack_compressed(array: np.ndarray, **keys: object) -> pa.RecordBatch:
    """Serialize an array like ``pack``, with zstd compression.

    Bytes are first grouped by their offset within a row, since bytes at the same offset vary least.
    """
    buffer = io.BytesIO()
    buffer.write(_COMPRESSION_MAGIC + len(array).to_bytes(8))
    np.save(buffer, array[:0], allow_pickle=False)
    if array.size:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T
        )
        buffer.write(pa.compress(byte_planes.copy().ravel(), "zstd"))
    columns = {**keys, "packed": buffer.getvalue()}
    return pa.record_batch({name: [value] for name, value in columns.items()})


def unpack(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[np.ndarray]:
    """Deserialize the arrays in rows created by ``pack`` or ``pack_compressed``."""
    for batch in batches:
        for packed in batch["packed"]:
            yield unpack_value(packed.as_py())


def unpack_value(packed: bytes) -> np.ndarray:
    """Deserialize a single ``packed`` value into an array."""
    buffer = io.BytesIO(packed)
    if not packed.startswith(_COMPRESSION_MAGIC):
        return np.load(buffer, allow_pickle=False)
    buffer.seek(len(_COMPRESSION_MAGIC))
    length = int.from_bytes(buffer.read(8))
    template = np.load(buffer, allow_pickle=False)
    array = np.empty((length, *template.shape[1:]), template.dtype)
    if array.size:
        byte_planes = np.frombuffer(
            pa.decompress(buffer.read(), array.nbytes, "zstd"), np.uint8
        )
        array.view(np.uint8).reshape(length, -1)[:] = byte_planes.reshape(-1, length).T
    return array


def slices(matrix: np.ndarray, size: int = _SLICE_ROWS) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of at most ``size`` rows."""
    return (matrix[start : start + size] for start in range(0, len(matrix), size))


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce record batches into tables of about ``_BATCH_BYTES`` each."""
    buffer, buffer_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        buffer.append(chunk)
        if (buffer_bytes := buffer_bytes + chunk.nbytes) >= _BATCH_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def positions_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    groups = (
        np.split(order, np.flatnonzero(np.diff(keys[order])) + 1) if len(keys) else []
    )
    return ((keys[group[0]], group) for group in groups)


def stable_product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ weights`` so that equal rows give bitwise-identical results.

    BLAS may round a row differently depending on its position in the batch.
    """
    return np.einsum(
        "ij,j...->i...", np.ascontiguousarray(matrix), np.ascontiguousarray(weights)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute squared distances to a small set of centres; equal points give identical rows."""
    squared = np.zeros((len(points), len(centres)))
    centre_axes = np.ascontiguousarray(centres.T)
    chunk_size = max(1, _CACHED_NUMBERS // max(1, len(centres)))
    for chunk, totals in zip(slices(points, chunk_size), slices(squared, chunk_size)):
        for point_axis, centre_axis in zip(chunk.T, centre_axes):
            diffs = point_axis[:, None] - centre_axis
            totals += np.square(diffs, out=diffs)
    return squared


def quick_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute ``squared_distances`` with one matrix product, at the cost of some rounding error."""
    left, right = distance_factors(points, centres)
    squared = left @ right.T
    return np.abs(squared, out=squared)


def distance_factors(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return augmented point and centre vectors whose inner products are the squared distances."""
    point_norms, centre_norms = (np.einsum("ij,ij->i", x, x) for x in (points, centres))
    left = np.column_stack([points, point_norms, np.ones(len(points))])
    return left, np.column_stack([-2 * centres, np.ones(len(centres)), centre_norms])


def apply_to_points(
    function: Callable[[np.ndarray], np.ndarray],
    point: Column | str,
    result_type: str = "double",
) -> Column:
    """Apply a function as an Arrow UDF; it must map a matrix of points to one value per point."""

    def evaluate(points: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([function(chunk) for chunk in slices(to_matrix(points))])
        )

    return arrow_udf(evaluate, result_type)(point)


@dataclass(frozen=True)
class Blocks:
    """Points packed into task-sized matrices, one per DataFrame row, for repeated passes.

    Arrow conversion dominates the cost of a lightweight pass; packed blocks incur it only once.
    Block membership and merge order depend only on the row keys, so even approximate summaries are
    deterministic across clusters and file layouts.
    """

    frame: DataFrame
    count: int
    view: Callable[[np.ndarray], np.ndarray] = np.asarray

    def viewed_through(self, view: Callable[[np.ndarray], np.ndarray]) -> "Blocks":
        """Return the same cached blocks with a ``view`` transform that each task applies on read."""
        return replace(self, view=view)

    def map(
        self, function: Callable[[np.ndarray], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Map each block to rows with the given schema."""
        view = self.view

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in unpack(batches):
                yield from function(view(matrix))

        return self.frame.mapInArrow(process_partition, schema)

    def aggregate(
        self,
        summarise: Callable[[np.ndarray], np.ndarray],
        combine: Callable[[Iterable[np.ndarray]], np.ndarray],
    ) -> np.ndarray:
        """Summarise each block as an array of bounded size, then tree-reduce the summaries."""
        view = self.view

        def summarise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, matrix in zip(
                    batch["block"].to_pylist(), unpack([batch])
                ):
                    yield pack(summarise(view(matrix)), block=block_id)

        def combine_in_order(summaries: pa.Table) -> np.ndarray:
            return combine(unpack([summaries.sort_by("block")]))

        def combine_group(group: pa.Table) -> pa.Table:
            return pa.table(
                pack(combine_in_order(group), block=group["task"][0].as_py())
            )

        partials = self.frame.mapInArrow(summarise_blocks, _BLOCK_SCHEMA)
        remaining = self.count
        while remaining > _FAN_IN:
            remaining = math.ceil(remaining / _FAN_IN)
            groups = partials.withColumn("task", expr(f"int(block div {_FAN_IN})"))
            groups = bounded.group_by_task(groups, remaining)
            partials = groups.applyInArrow(combine_group, _BLOCK_SCHEMA)
        return combine_in_order(partials.toArrow())

    def total(self, partial_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``partial_sum`` to each chunk of points and sum the results."""
        view = self.view

        def sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
            return reduce(np.add, arrays)

        def sum_block(matrix: np.ndarray) -> np.ndarray:
            return sum_arrays(partial_sum(view(chunk)) for chunk in slices(matrix))

        return self.viewed_through(np.asarray).aggregate(sum_block, sum_arrays)


@contextmanager
def packed_blocks(
    rows: DataFrame,
    key: str,
    point: Column,
    row_count: int,
    max_tasks: int | None = None,
) -> Iterator[Blocks]:
    """Pack the points of ``row_count`` uniquely keyed rows into blocks, cached within the context.

    Uses one task per block, capped at ``max_tasks``.
    """
    bounded.require_rows(row_count)
    min_blocks = min(_SMALL_BLOCK_COUNT, math.ceil(row_count / bounded.MIN_TASK_ROWS))
    block_count = max(min_blocks, math.ceil(row_count / BLOCK_ROWS))

    def pack_in_key_order(block: pa.Table) -> pa.Table:
        points = to_matrix(block.sort_by("key")["point"])
        return pa.table(pack(points, block=block["task"][0].as_py()))

    task = pmod(xxhash64(key), lit(block_count)).cast("int").alias("task")
    keyed = rows.select(task, col(key).alias("key"), point.alias("point"))
    by_block = bounded.group_by_task(keyed, min(block_count, max_tasks or block_count))
    packed = by_block.applyInArrow(pack_in_key_order, _BLOCK_SCHEMA)
    with cached(packed):
        yield Blocks(packed, block_count)
