"""Least squares, ridge and lasso regression in a single pass over the data.

All three depend on the data only through the cross products of the features and target. Spark
aggregates these once; each penalty is then solved on the feature-by-feature Gram matrix.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from sheafline.functions.constants import constant_array
from sheafline.models.convergence import iterate_with_limit
from sheafline.operators.encoding import FeatureSpace
from sheafline.operators.matrices import Blocks, packed_blocks

# Eigenvalues below this fraction of the largest indicate exact collinearity, such as that in a
# full set of one-hot indicators.
_RANK_TOLERANCE = 1e-13

_LASSO_TOLERANCE = 1e-10
_MAX_LASSO_SWEEPS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per feature in ``space``."""

    space: FeatureSpace
    coefficients: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        """Build the prediction as a native Spark expression over the raw input columns."""
        space = self.space
        numeric_coefs, indicator_coefs = np.split(
            self.coefficients, [space.numeric_width]
        )
        effects = indicator_coefs / space.indicator_divisor
        terms = [lit(self.intercept - float(effects @ space.indicator_centre))]
        terms += [
            value * coef
            for value, coef in zip(space.scaler.scaled(), numeric_coefs.tolist())
        ]
        for category, offset in zip(space.categories, space.indicator_offsets):
            effects_by_code = [0.0, *effects[offset : offset + len(category.levels)]]
            terms.append(constant_array(effects_by_code, "double")[category.code()])
        return reduce(operator.add, terms)

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as a column."""
        return rows.withColumn(output_col, self.prediction())


class LinearProblem:
    """Regression training data reduced to its centred cross products.

    Ridge and lasso accept features on any scale. Least squares and leave-one-out errors require
    standardised numeric features to distinguish collinear features from small-scale ones.
    """

    def __init__(self, blocks: Blocks, space: FeatureSpace):
        def compute_cross_products(points: np.ndarray) -> np.ndarray:
            augmented = np.column_stack(
                [space.expand(points), points[:, -1], np.ones(len(points))]
            )
            return augmented.T @ augmented

        sums = blocks.total(compute_cross_products)
        self._blocks = blocks
        self._space = space
        self._count = sums[-1, -1]
        means = sums[-1, :-1] / self._count
        centred = sums[:-1, :-1] - self._count * np.outer(means, means)
        self._feature_means = means[:-1]
        self._target_mean = means[-1]
        self._gram = centred[:-1, :-1]
        self._with_target = centred[:-1, -1]
        self._target_variance = max(0.0, centred[-1, -1] / self._count)
        eigenvalues, eigenvectors = np.linalg.eigh(self._gram)
        is_nonzero = eigenvalues > _RANK_TOLERANCE * max(eigenvalues[-1], 1.0)
        self._variances = eigenvalues[is_nonzero]
        self._directions = eigenvectors[:, is_nonzero]

    def least_squares(self) -> LinearModel:
        """Fit ordinary least squares, choosing the minimum-norm solution if it is not unique."""
        rotated_coefs = self._with_target @ self._directions / self._variances
        return self._model(self._directions @ rotated_coefs)

    def ridge(self, alpha: float) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the coefficients' squared norm."""
        penalised_gram = self._gram + alpha * np.eye(len(self._gram))
        scale = np.sqrt(penalised_gram.diagonal())
        scaled_coefs = np.linalg.solve(
            penalised_gram / np.outer(scale, scale), self._with_target / scale
        )
        return self._model(scaled_coefs / scale)

    def leave_one_out_errors(self, alphas: Sequence[float]) -> np.ndarray:
        """Compute the exact leave-one-out MSE for each ridge penalty in one additional pass.

        A row's leave-one-out residual is ``residual / (1 - leverage)``, so no refitting is needed.
        """
        space = self._space
        eigenvectors = self._directions
        n_rows = self._count
        feature_means = self._feature_means
        target_mean = self._target_mean
        shrinkage = 1 / (self._variances[:, None] + np.asarray(alphas))
        coefficients = (self._with_target @ eigenvectors)[:, None] * shrinkage

        def sum_squared_errors(points: np.ndarray) -> np.ndarray:
            rotated = (space.expand(points) - feature_means) @ eigenvectors
            residuals = points[:, -1:] - target_mean - rotated @ coefficients
            leverages = rotated**2 @ shrinkage + 1 / n_rows
            return (
                (residuals / np.maximum(1 - leverages, np.finfo(float).eps)) ** 2
            ).sum(axis=0)

        return self._blocks.total(sum_squared_errors) / n_rows

    def tuned_ridge(self, alphas: Sequence[float]) -> tuple[float, LinearModel]:
        """Return the alpha with the lowest leave-one-out error (first on ties) and its model."""
        alpha = alphas[int(self.leave_one_out_errors(alphas).argmin())]
        return alpha, self.ridge(alpha)

    def lasso(self, alpha: float) -> LinearModel:
        """Minimise half the mean squared error plus ``alpha`` times the coefficients' L1 norm."""
        gram = self._gram / self._count
        target_cov = self._with_target / self._count
        tolerance = _LASSO_TOLERANCE * self._target_variance**0.5
        return self._model(_solve_lasso(gram, target_cov, alpha, tolerance))

    def _model(self, coefficients: np.ndarray) -> LinearModel:
        intercept = float(self._target_mean - coefficients @ self._feature_means)
        return LinearModel(self._space, coefficients, intercept)


@contextmanager
def linear_problem(
    rows: DataFrame, key: str, space: FeatureSpace, target: str
) -> Iterator[LinearProblem]:
    """Set up the regression of ``target`` on ``space``, which must be fitted on the same rows."""
    with packed_blocks(rows, key, space.point(target), space.row_count) as blocks:
        yield LinearProblem(blocks, space)


def fit_linear(
    rows: DataFrame,
    key: str,
    space: FeatureSpace,
    target: str,
    solve: Callable[[LinearProblem], LinearModel],
) -> LinearModel:
    """Fit a linear regression using the given solver."""
    with linear_problem(rows, key, space, target) as problem:
        return solve(problem)


def _solve_lasso(
    gram: np.ndarray, target_cov: np.ndarray, alpha: float, tolerance: float
) -> np.ndarray:
    """Find signs by coordinate descent, then solve the active set directly to converge faster."""
    weights = np.zeros(len(gram))
    variances = gram.diagonal()
    for _ in iterate_with_limit(_MAX_LASSO_SWEEPS, "the lasso"):
        previous_weights = weights.copy()
        for j in np.flatnonzero(variances > 0):
            residual_cov = target_cov[j] - gram[j] @ weights + variances[j] * weights[j]
            weights[j] = (
                residual_cov - min(alpha, max(-alpha, residual_cov))
            ) / variances[j]
        if ((weights - previous_weights) ** 2 * variances).max() <= tolerance**2:
            break
        active = np.flatnonzero(weights)
        neg_gradient = (
            target_cov[active]
            - gram[active] @ weights
            - alpha * np.sign(weights[active])
        )
        damping = _LASSO_TOLERANCE * np.diag(variances[active])
        step = np.linalg.solve(gram[np.ix_(active, active)] + damping, neg_gradient)
        # Truncate the step where the first coefficient would change sign.
        weights[active] += step / (-step / weights[active]).max(initial=1.0)
    return weights
