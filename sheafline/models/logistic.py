"""Logistic regression using Newton's method, with one pass over the data per iteration.

With at most a few thousand features the Hessian fits in memory, and Newton's method converges in
under ten passes regardless of feature scale. MLlib's solver takes up to a hundred.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from sheafline.models.convergence import iterate_with_limit
from sheafline.models.linear import LinearModel
from sheafline.operators.encoding import FeatureSpace
from sheafline.operators.matrices import Blocks, packed_blocks

# Stop after a step whose expected relative decrease in loss is below this tolerance.
_TOLERANCE = 1e-10
_MAX_STEPS = 100


@dataclass(frozen=True)
class LogisticClassifier:
    """A linear model of the log odds of label 1."""

    log_odds: LinearModel

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` and ``predicted`` columns."""
        return with_predictions(rows, self.log_odds.prediction())


def with_predictions(rows: DataFrame, log_odds: Column) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``predicted`` label (1 if above 0.5)."""
    scored_df = rows.withColumn("probability", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn("predicted", (col("probability") > 0.5).cast("int"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    rows: DataFrame, key: str, space: FeatureSpace, label: str
) -> LogisticClassifier:
    """Minimise total log loss plus half the squared L2 norm; the intercept is not penalised."""
    l2_mask = np.append(np.ones(space.width), 0.0)
    weights = np.zeros(len(l2_mask))
    step = 0.0
    best_loss = np.inf
    with packed_blocks(rows, key, space.point(label), space.row_count) as blocks:
        for _ in iterate_with_limit(_MAX_STEPS, "the logistic regression"):
            loss, gradient, hessian = _log_loss(blocks, space, weights)
            loss += l2_mask @ weights**2 / 2
            if loss > best_loss:
                step /= 2
                weights = weights + step
                continue
            best_loss, gradient = loss, gradient + l2_mask * weights
            step = np.linalg.solve(
                hessian + np.diag(np.maximum(l2_mask, 1e-9)), gradient
            )
            weights = weights - step
            if step @ gradient <= _TOLERANCE * max(loss, 1.0):
                break
    return LogisticClassifier(LinearModel(space, weights[:-1], float(weights[-1])))


def _log_loss(
    blocks: Blocks, space: FeatureSpace, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, its gradient and its Hessian."""

    def compute_block_stats(points: np.ndarray) -> np.ndarray:
        features = np.column_stack([space.expand(points), np.ones(len(points))])
        labels = points[:, -1]
        log_odds = features @ weights
        probabilities = sigmoid(log_odds)
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        weighted = features * np.sqrt(probabilities * (1 - probabilities))[:, None]
        return np.concatenate(
            [
                [loss],
                (probabilities - labels) @ features,
                (weighted.T @ weighted).ravel(),
            ]
        )

    loss, gradient, hessian = np.split(
        blocks.total(compute_block_stats), [1, 1 + len(weights)]
    )
    return loss[0], gradient, hessian.reshape(len(weights), -1)
