"""Vectorized 64-bit hashing of word shingles for batches of texts."""

import numpy as np

from sheafline.llm.texts import FoldedTexts, lengths_to_offsets, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_shingles(
    texts: FoldedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word shingles in text order, and the shingle count for each text.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    word_starts = np.flatnonzero((texts.codes[1:] != 0) & (texts.codes[:-1] == 0)) + 1
    word_counts = np.diff(np.searchsorted(word_starts, texts.bounds))
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    word_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
    word_hashes[concat_ranges(offsets[:-1], word_counts)] = _hash_words(
        texts.codes, word_starts
    )
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(shingle_size):
        shingle_hashes = (
            shingle_hashes * np.uint64(_HASH_BASE)
            + word_hashes[i : i + len(shingle_hashes)]
        )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return (
        mix64(shingle_hashes[concat_ranges(offsets[:-1], shingle_counts)]),
        shingle_counts,
    )


def _hash_words(codes: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash for each word, normalized to be independent of its position."""
    powers = np.cumprod(np.full(len(codes), _HASH_BASE, np.uint64))
    sums = np.add.reduceat(codes * powers, word_starts)
    return mix64(
        sums
        * powers[-1 - word_starts]
        * np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    )
