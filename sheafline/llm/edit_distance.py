"""Minimum edit distance between a pattern and any substring of a text (Myers 1999).

Each column of the dynamic programming matrix is encoded as two bit vectors, ``vp`` and ``vn``,
marking the rows with a vertical delta of +1 and -1; ``hp`` and ``hn`` mark the horizontal deltas.
A few bitwise operations advance the column by one character of the text.
"""

from collections.abc import Sequence

import numpy as np

from sheafline.llm.texts import to_code_points

WORD_BITS = 64


def within(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance for any non-empty pattern, using Python ints."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    last_bit = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    min_distance = distance
    for character in text:
        vp, vn, hp, hn = _advance_column(char_masks.get(character, 0), vp, vn)
        vp &= full_mask
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


class BitParallelMatcher:
    """Match patterns that fit in a machine word at thousands of text positions at once.

    Characters are compared by their lowest byte only. This keeps the lookup tables small and can
    only underestimate a distance, which is safe for a prefilter.
    """

    def __init__(self, patterns: Sequence[str]):
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._places = np.zeros((len(patterns), 256), np.uint64)
        bits = np.uint64(1) << np.arange(WORD_BITS, dtype=np.uint64)
        for char_masks, pattern in zip(self._places, patterns):
            np.bitwise_or.at(
                char_masks, to_code_points(pattern) & 255, bits[: len(pattern)]
            )

    def within(
        self,
        pattern_ids: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        padding: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each pattern's edit distance within ``padding`` of its position."""
        lengths = self._lengths[pattern_ids]
        distance = lengths.astype(np.uint64)
        min_distance = distance.copy()
        last_bit = distance - 1
        vn = np.zeros_like(distance)
        vp = ~vn
        table_offsets = pattern_ids * 256
        starts = starts - padding
        for step in range((lengths + 2 * padding).max()):
            match_mask = self._places.take(
                table_offsets + (code_points.take(starts + step, mode="clip") & 255)
            )
            vp, vn, hp, hn = _advance_column(match_mask, vp, vn)
            distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
            np.minimum(min_distance, distance, out=min_distance)
        return min_distance.astype(np.int64)


def _advance_column(match_mask, vp, vn):
    """Return the next column's vertical and horizontal deltas as ``(vp, vn, hp, hn)``."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    shifted_hp = hp << 1
    return hn << 1 | ~(diagonal_zero | shifted_hp), shifted_hp & diagonal_zero, hp, hn
