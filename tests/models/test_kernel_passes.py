"""A kernel SVM training pass stores the kernel matrix once, without full-size temporaries."""

from types import SimpleNamespace

import numpy as np
import pytest

from sheafline.models import kernel_svm
from sheafline.operators.neighbours.metric import Metric
from tests.support import measure_peak_bytes


def test_kernel_matrix_is_computed_in_batches():
    rng = np.random.default_rng(13)
    metric = Metric(2, (np.array([0.0, 1, 3]),))
    points = np.column_stack([rng.normal(size=(1_000, 2)), rng.integers(3, size=1_000)])
    labels = np.sign(points[:, 0])
    landmarks = points[:100]
    weights = rng.normal(size=101)
    blocks = SimpleNamespace(
        total=lambda block_fn: block_fn(np.column_stack([points, labels]))
    )

    def compute_loss() -> float:
        return kernel_svm._compute_hinge_bound(blocks, metric, 0.5, landmarks, weights)[
            0
        ]

    margins = (
        np.exp(-0.5 * metric.to_each(points, landmarks)) @ weights[:-1] + weights[-1]
    )
    slack = 1 - labels * margins
    assert compute_loss() == pytest.approx((slack + np.hypot(slack, 0.05)).sum() / 2)
    assert measure_peak_bytes(compute_loss) < 2 * 8 * len(points) * len(weights)
