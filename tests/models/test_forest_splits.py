"""Split selection for small nodes skips empty histogram bins."""

import numpy as np

from sheafline.models.trees.examples import Resample
from sheafline.models.trees.nodes import FIRST_ROOT
from sheafline.models.trees.splits import SplitCandidates
from tests.support import measure_peak_bytes


def test_evaluates_only_non_empty_bins():
    bin_upper_bounds = np.tile(np.arange(63.0), (2, 1))
    candidates = SplitCandidates(
        ("x", "z"), bin_upper_bounds, (), "y", 0.0, (0.0, 9.0), 600
    )
    nodes, positions = np.divmod(np.arange(600), 3)
    bin_indices = candidates.slots(
        np.column_stack([np.zeros(600), nodes % 40 + 10 * positions])
    )
    row_stats = np.stack([np.ones(600), np.array([0.0, 1, 9])[positions]])
    sample = Resample(FIRST_ROOT + np.arange(200), nodes, bin_indices.T, row_stats)
    parents, children = candidates.best_splits(
        sample.keys, sample.histograms(candidates)
    )
    np.testing.assert_array_equal(parents["slot"], 64 + np.arange(200) % 40 + 10)
    np.testing.assert_array_equal(children["mean"], [0.5, 9] * 200)
    histograms = sample.histograms(candidates)
    assert (
        measure_peak_bytes(lambda: candidates.best_splits(sample.keys, histograms))
        < histograms.nbytes
    )
