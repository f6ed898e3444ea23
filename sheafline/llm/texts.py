"""Texts as NumPy arrays, for the work that tasks do on whole Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Working arrays take some tens of bytes per character, so batches are worked through in slices.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256

# The planes of Unicode that hold letters, marks and digits end here.
_LETTER_PLANES_END = 0x40000


class FoldedTexts(NamedTuple):
    """Texts laid end to end as code points: words in lower case, and 0 for all between them.

    Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, which includes an added 0 at either end.
    """

    codes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> list[str]:
        """Each text without the added 0 at its ends."""
        text = from_code_points(self.codes)
        return [text[start + 1 : end - 1] for start, end in pairwise(self.bounds)]


class CaseFolder:
    """Reduces texts to their words: runs of Unicode letters, marks and digits."""

    def __init__(self) -> None:
        codes = np.arange(_LETTER_PLANES_END, dtype=np.uint32)
        codes[0] = codes[0xD800:0xE000] = ord(" ")
        characters = pa.array(codes.view("U1"))
        in_word = pc.match_substring_regex(characters, r"[\pL\pM\pN]")
        lowered = pc.utf8_lower(pa.scalar(from_code_points(codes))).as_py()
        self._folded = to_code_points(lowered) * in_word.to_numpy(zero_copy_only=False)

    def fold(self, texts: pa.Array) -> FoldedTexts:
        """Fold the texts, with one 0 between words. Null is read as empty."""
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        bounds = lengths_to_offsets([len(text) for text in padded])
        codes = self._folded.take(to_code_points("".join(padded)), mode="clip")
        kept = codes != 0
        kept[1:] |= codes[:-1] != 0
        kept[bounds[:-1]] = True
        return FoldedTexts(
            codes[kept], bounds - np.searchsorted(np.flatnonzero(~kept), bounds)
        )


def to_code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(codes: np.ndarray) -> str:
    """The text of the code points."""
    return codes.tobytes().decode("utf-32-le")


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def cuts(sizes: np.ndarray, budget: int, max_rows: int) -> Iterator[slice]:
    """Cut rows into stretches within a budget of size. A larger row gets a stretch to itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + budget, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, budget: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """The texts in order, a bounded number of bytes at a time. No text is ever cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[rows] for rows in cuts(sizes, budget, max_rows))


def apply_text_udf(
    text: Column,
    result_type: str,
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """A column computed from whole texts. Each task calls ``prepare`` once for its function.

    Bytes that are not UTF-8 arrive as replacement characters.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            yield pa.concat_arrays([compute(part) for part in iter_text_slices(batch)])

    return arrow_udf(apply, result_type)(make_valid_utf8(text))


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that ``packed`` made a column of."""
    rows = column.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return values, lengths_to_offsets([len(row) for row in rows]) // values.itemsize
