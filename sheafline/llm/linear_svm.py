"""A sparse linear support vector machine trained by dual coordinate descent (Hsieh et al. 2008)."""

from itertools import pairwise

import numpy as np

_TOLERANCE = 0.05


def fit_linear_svm(
    indices: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    cost: float = 4.0,
) -> np.ndarray:
    """Return the ``num_features`` weights and the bias minimizing the regularized squared hinge loss.

    The dual is strongly convex, so the solver always converges to within the tolerance.
    """
    rows = [
        (
            np.append(indices[start:end], num_features),
            np.append(values[start:end], 1.0) * label,
        )
        for (start, end), label in zip(pairwise(offsets), labels)
    ]
    ridge = 1 / (2 * cost)
    hessian_diag = [signed_values @ signed_values + ridge for _, signed_values in rows]
    weights = np.zeros(num_features + 1)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            feature_indices, signed_values = rows[i]
            gradient = weights[feature_indices] @ signed_values - 1 + ridge * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-duals[i], -gradient / hessian_diag[i])
                duals[i] += step
                weights[feature_indices] += step * signed_values
                max_violation = max(max_violation, abs(gradient))
    return weights
