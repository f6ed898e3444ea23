"""Improved consistent weighted sampling (Ioffe 2010).

For each sample, a feature of weight ``w`` draws ``r, c ~ Gamma(2, 1)`` and ``b ~ Uniform(0, 1)``.
Its step is ``t = floor(ln w / r + b)`` and its value is ``a = c / exp(r (t - b + 1))``. The sample
is the feature with the minimum value, together with its step. Two sets produce the same sample with
probability equal to their weighted Jaccard similarity.

Since ``a >= c exp(-r) / w``, most features cannot be the minimum regardless of their step. The random
triples come from a fixed pool sorted by this lower bound, so a feature can be pruned with a single
comparison of its hash.
"""

import numpy as np

from sheafline.llm.near_dedup.shingles import mix64
from sheafline.llm.texts import concat_ranges

_POOL_BITS = 18

# A set's minimum is Exp(total weight), so it exceeds _REACH / total weight with probability e^-5.
_REACH = 5.0

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


class WeightedSampler:
    """Draws ``count`` samples per weighted set, deterministically across machines."""

    def __init__(self, count: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        rates, scales = rng.gamma(2.0, size=(2, 1 << _POOL_BITS))
        bounds = scales * np.exp(-rates)
        order = np.argsort(bounds)
        self._bounds = bounds[order]
        self._rates = rates[order]
        self._scales = scales[order]
        self._shifts = rng.random(1 << _POOL_BITS)
        self._multipliers = rng.integers(1 << 32, size=count, dtype=np.uint32) | 1

    def sample(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        reach: float = _REACH,
    ) -> np.ndarray:
        """Return one row of hashed samples per non-empty set. ``reach`` affects only performance."""
        sizes = np.diff(offsets)
        features = features.astype(np.uint32)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        log_weights = np.log(weights, dtype=np.float64)
        cutoffs = reach / np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
        pool_limits = np.searchsorted(
            self._bounds, 1.001 * cutoffs[set_ids] * weights, side="right"
        )
        hash_limits = np.minimum(
            pool_limits << (32 - _POOL_BITS), (1 << 32) - 1
        ).astype(np.uint32)
        cutoff_keys = cutoffs.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        samples = np.zeros((len(self._multipliers), len(sizes)), np.uint64)
        for sample_row, multiplier in zip(samples, self._multipliers):
            hashes = features * multiplier
            min_keys = np.full(len(sizes), _EMPTY_SENTINEL)
            candidates = np.flatnonzero(hashes <= hash_limits)
            self._compete(
                hashes[candidates],
                log_weights[candidates],
                set_ids[candidates],
                min_keys,
                sample_row,
            )
            unresolved_sets = np.flatnonzero(min_keys >= cutoff_keys)
            rescan_indices = concat_ranges(
                offsets[unresolved_sets], sizes[unresolved_sets]
            )
            self._compete(
                hashes[rescan_indices],
                log_weights[rescan_indices],
                set_ids[rescan_indices],
                min_keys,
                sample_row,
            )
        return samples.T

    def _compete(
        self, hashes, log_weights, set_ids, min_keys: np.ndarray, sample_row: np.ndarray
    ) -> None:
        """Update ``min_keys`` and ``sample_row`` in place where a feature lowers its set's minimum."""
        pool_indices = (hashes >> (32 - _POOL_BITS)).astype(np.intp)
        rates = self._rates[pool_indices]
        shifts = self._shifts[pool_indices]
        steps = np.floor(log_weights / rates + shifts)
        values = (
            self._scales[pool_indices] * np.exp(rates * (shifts - steps - 1))
        ).astype(np.float32)
        # Positive floats sort in the same order as their bit patterns; the feature hash breaks ties.
        keys = values.view(np.uint32).astype(np.uint64) << 32 | hashes
        np.minimum.at(min_keys, set_ids, keys)
        min_indices = np.flatnonzero(keys == min_keys[set_ids])
        sample_row[set_ids[min_indices]] = (
            steps[min_indices].astype(np.int64).view(np.uint64) << 32
            | hashes[min_indices]
        )


def compute_band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per set and band, hashed from the band's index and samples."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in np.hsplit(samples, samples.shape[1] // num_bands):
        keys = mix64(mix64(keys) + row)
    return np.ascontiguousarray(keys).view(np.int64)
