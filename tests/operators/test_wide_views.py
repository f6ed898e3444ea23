"""Test that peak memory stays bounded when a view expands a block to many more columns."""

import numpy as np
import pytest

from sheafline.operators.matrices import Blocks
from sheafline.operators.micro_clusters import build_micro_clusters
from tests.support import measure_peak_bytes

CODES = np.random.default_rng(12).integers(100, size=(40_000, 1)).astype(float)
WIDE_BYTES = 100 * CODES.nbytes


@pytest.fixture
def one_hot(monkeypatch) -> Blocks:
    """Return a single one-hot block, aggregated in-process so its memory can be traced."""
    monkeypatch.setattr(
        Blocks, "aggregate", lambda blocks, map_fn, _: map_fn(blocks.view(CODES))
    )
    return Blocks(None, 1, lambda codes: (codes == np.arange(100)).astype(float))


def test_micro_clustering_holds_one_copy_of_view_in_memory(one_hot):
    summary = build_micro_clusters(one_hot, 4)
    np.testing.assert_allclose(
        summary["weight"] @ summary["centre"], one_hot.view(CODES).sum(0)
    )
    assert (
        measure_peak_bytes(lambda: build_micro_clusters(one_hot, 4)) < 1.5 * WIDE_BYTES
    )


def test_total_holds_only_a_slice_of_view_in_memory(one_hot):
    assert one_hot.total(np.sum) == len(CODES)
    assert measure_peak_bytes(lambda: one_hot.total(np.sum)) < WIDE_BYTES / 10
