"""Similarity and LSH settings for near-duplicate detection."""

from dataclasses import dataclass

# Sums of rounded weights can fall short of an exact threshold by this much.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NearDedupOptions:
    """Options for near-duplicate detection.

    Texts are linked if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s**band_rows)**bands``,
    which is 99.99% at 0.8 with the defaults. ``block_bytes`` and ``tile_shingles`` limit the data
    held by each task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_rows: int = 5
    block_bytes: int = 6 << 20
    tile_shingles: int = 500_000

    def reached(self, overlap, total_weight, other_total_weight):
        """Check whether weighted Jaccard similarity meets the threshold, for arrays or columns."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total_weight + other_total_weight - overlap
        )
