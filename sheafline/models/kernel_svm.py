"""A support vector classifier with a Gaussian (RBF) kernel, trained on all rows.

The exact kernel matrix is quadratic in the row count. The decision function is therefore
restricted to kernels centred on a fixed number of landmark rows (the Nystrom method). Its hinge
loss is minimised over all rows by iteratively reweighted least squares, one pass per iteration.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col

from sheafline.models.convergence import iterate_with_limit
from sheafline.operators.encoding import FeatureSpace
from sheafline.operators.matrices import (
    Blocks,
    apply_to_points,
    packed_blocks,
    stable_product,
)
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.sampling import SEED

_RANK_TOLERANCE = 1e-8

# Rows per batch, small enough for the kernel computation to stay in the CPU cache.
_CACHED_ROWS = 64

# Smoothing width for the hinge loss, which keeps the weights finite.
_SMOOTHING = 0.05

# Each step minimises a quadratic upper bound on the loss; any factor below 2 still lowers the loss.
_OVER_RELAXATION = 1.8
_TOLERANCE = 2e-3
_MAX_STEPS = 50


@dataclass(frozen=True)
class KernelClassifier:
    """Scores rows as ``bias + sum(weights * exp(-gamma * squared distance to each landmark))``."""

    space: FeatureSpace
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``margin`` (the signed decision value) and ``predicted`` (1 if positive, else 0)."""
        point, metric = self.space.distances()

        def compute_margins(points: np.ndarray) -> np.ndarray:
            kernel = np.exp(-self.gamma * metric.to_each(points, self.landmarks))
            return stable_product(kernel, self.weights) + self.bias

        scored = rows.withColumn("margin", apply_to_points(compute_margins, point))
        return scored.withColumn("predicted", (col("margin") > 0).cast("int"))


def fit_kernel_svm(
    rows: DataFrame,
    key: str,
    space: FeatureSpace,
    label: str,
    gamma: float | None = None,
    penalty: float = 1.0,
    landmark_count: int = 384,
) -> KernelClassifier:
    """Train an SVM on the rows used to fit ``space``. ``label`` is 0 or 1, and ``penalty`` is C.

    ``gamma`` defaults to 1 / feature count, which suits standardised features. A larger
    ``landmark_count`` approximates the exact SVM more closely, at quadratic cost per row.
    """
    gamma = gamma or 1 / space.width
    point, metric = space.distances()
    labelled_point = array_append(point, col(label) * 2.0 - 1.0)
    with packed_blocks(rows, key, labelled_point, space.row_count) as blocks:
        sample = partial(_sample_landmarks, count=landmark_count)
        landmarks = blocks.aggregate(lambda block: sample([block[:, :-1]]), sample)
        landmark_kernel = np.exp(-gamma * metric.to_each(landmarks, landmarks))
        weights = _minimise_hinge_loss(
            partial(_compute_hinge_bound, blocks, metric, gamma, landmarks),
            landmark_kernel,
            penalty,
        )
    return KernelClassifier(space, gamma, landmarks, weights[:-1], float(weights[-1]))


def _minimise_hinge_loss(
    hinge_bound: Callable, landmark_kernel: np.ndarray, penalty: float
) -> np.ndarray:
    """Find the landmark weights and bias minimising C * hinge loss + half the squared norm."""
    # In this basis the function's squared norm equals that of its coordinates, excluding the bias.
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
    basis = np.pad(
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]), (0, 1)
    )
    basis[-1, -1] = 1.0
    l2_mask = np.append(np.ones(is_nonzero.sum()), 0.0)

    coordinates = np.zeros(len(l2_mask))
    previous_loss = np.inf
    for _ in iterate_with_limit(_MAX_STEPS, "the kernel classifier"):
        hinge_loss, hinge_gradient, bound_hessian = hinge_bound(basis @ coordinates)
        loss = penalty * hinge_loss + l2_mask @ coordinates**2 / 2
        gradient = penalty * hinge_gradient @ basis + l2_mask * coordinates
        hessian = penalty * basis.T @ bound_hessian @ basis + np.diag(l2_mask)
        coordinates = coordinates - _OVER_RELAXATION * np.linalg.solve(
            hessian, gradient
        )
        if previous_loss - loss <= _TOLERANCE * loss:
            break
        previous_loss = loss
    return basis @ coordinates


def _sample_landmarks(parts: Iterable[np.ndarray], count: int) -> np.ndarray:
    distinct = np.unique(np.concatenate(list(parts)), axis=0)
    return np.random.default_rng(SEED).permutation(distinct)[:count]


def _compute_hinge_bound(
    blocks: Blocks,
    metric: Metric,
    gamma: float,
    landmarks: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total hinge loss, its gradient and the Hessian of a quadratic upper bound."""

    def compute_partial_sums(block: np.ndarray) -> np.ndarray:
        features = np.empty((len(block), len(weights)))
        labels = block[:, -1]
        for rows, sq_distances in metric.estimates(
            block[:, :-1], landmarks, _CACHED_ROWS
        ):
            np.exp(
                np.multiply(sq_distances, -gamma, out=sq_distances),
                out=features[rows, :-1],
            )
        features[:, -1] = 1
        slack = 1 - labels * (features @ weights)
        smooth_abs = np.hypot(slack, _SMOOTHING)
        gradient = (-labels * (1 + slack / smooth_abs) / 2) @ features
        features /= np.sqrt(2 * smooth_abs)[:, None]
        loss = (slack + smooth_abs).sum() / 2
        return np.concatenate([[loss], gradient, (features.T @ features).ravel()])

    loss, gradient, hessian = np.split(
        blocks.total(compute_partial_sums), [1, 1 + len(weights)]
    )
    return loss[0], gradient, hessian.reshape(len(weights), -1)
