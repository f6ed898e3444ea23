"""A neural network with one hidden layer, trained with early stopping on validation loss.

In each epoch, every block runs Adam over its own rows from the same initial weights, and the
results are averaged (McDonald et al. 2010). One pass over the data therefore makes hundreds of
updates, whereas a full-batch solver such as MLlib's makes one.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from sheafline.models.convergence import iterate_with_limit
from sheafline.models.logistic import sigmoid, with_predictions
from sheafline.operators.encoding import FeatureSpace
from sheafline.operators.matrices import (
    apply_to_points,
    packed_blocks,
    slices,
    stable_product,
)
from sheafline.operators.sampling import SEED

MAX_EPOCHS = 200

# Stop when validation loss improves by less than the tolerance over this many consecutive epochs.
EARLY_STOPPING_PATIENCE = 3
_TOLERANCE = 1e-3

# One row in this many is held out for validation.
_VALIDATION_EVERY = 10

_BATCH_ROWS = 128
_MIN_UPDATES = 100
_LEARNING_RATE = 0.005


@dataclass(frozen=True)
class NeuralNet:
    """A network with one hidden ReLU layer and a linear output for the log odds of label 1.

    ``validation_losses`` has one loss per epoch; ``weights`` are those with the lowest loss.
    """

    space: FeatureSpace
    weights: np.ndarray
    validation_losses: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the ``predicted`` label (1 if above 0.5)."""
        log_odds = partial(_log_odds, self.space, self.weights)
        return with_predictions(rows, apply_to_points(log_odds, self.space.point()))


def fit_neural_net(
    rows: DataFrame,
    key: str,
    space: FeatureSpace,
    label: str,
    hidden_units: int = 50,
    max_passes: int = MAX_EPOCHS,
) -> NeuralNet:
    """Train the network on the log loss of a 0/1 label.

    If the dataset is so small that no rows are held out, validate on the training rows.
    """
    param_count = (space.width + 2) * hidden_units + 1
    init_bound = math.sqrt(6 / (space.width + hidden_units))
    best_weights = weights = np.random.default_rng(SEED).uniform(
        -init_bound, init_bound, param_count
    )
    is_validation = (pmod(F.hash(key), lit(_VALIDATION_EVERY)) == 0).cast("int")
    losses = []
    with packed_blocks(
        rows, key, space.point(is_validation, label), space.row_count
    ) as blocks:
        for epoch in iterate_with_limit(max_passes, "the neural net"):
            sums = blocks.aggregate(partial(_train_block, space, weights, epoch), sum)
            (val_count, val_loss, total_loss), avg_weights = (
                sums[:3],
                sums[3:] / space.row_count,
            )
            losses.append(
                val_loss / val_count if val_count else total_loss / space.row_count
            )
            if losses[-1] == min(losses):
                best_weights = weights
            if (
                min(losses[:-EARLY_STOPPING_PATIENCE], default=math.inf) - min(losses)
                < _TOLERANCE
            ):
                break
            weights = avg_weights
    return NeuralNet(space, best_weights, np.array(losses))


def _unpack_layers(space: FeatureSpace, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return views of the hidden weights, hidden biases, output weights and output bias."""
    by_unit = weights[:-1].reshape(space.width + 2, -1)
    return by_unit[:-2], by_unit[-2], by_unit[-1], weights[-1:]


def _log_odds(
    space: FeatureSpace, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    w_hidden, b_hidden, w_output, b_output = _unpack_layers(space, weights)
    hidden = np.maximum(0, stable_product(space.expand(points), w_hidden) + b_hidden)
    return stable_product(hidden, w_output) + b_output


def _train_block(
    space: FeatureSpace, weights: np.ndarray, number: int, points: np.ndarray
) -> np.ndarray:
    """Evaluate the weights on a block, then train on it for epoch ``number``.

    Returns the validation row count, the validation loss and the loss with a fallback to training
    rows, followed by the updated weights multiplied by the block size.
    """
    is_validation = points[:, -2] == 1
    loss = 0.0
    for chunk in slices(points[is_validation] if is_validation.any() else points):
        log_odds = _log_odds(space, weights, chunk)
        loss += (np.logaddexp(0, log_odds) - chunk[:, -1] * log_odds).sum()
    order = np.random.default_rng([SEED, number]).permutation(
        np.flatnonzero(~is_validation)
    )
    order = np.resize(
        order, max(len(order), _MIN_UPDATES * min(len(order), _BATCH_ROWS))
    )
    weights = weights.copy()
    moment1 = 0.0
    moment2 = 0.0
    for step, batch in enumerate(slices(order, _BATCH_ROWS), start=1):
        gradient = _gradient(space, weights, points[batch])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        step_size = _LEARNING_RATE * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
    return np.concatenate(
        [[is_validation.sum(), loss * is_validation.any(), loss], weights * len(points)]
    )


def _gradient(
    space: FeatureSpace, weights: np.ndarray, points: np.ndarray
) -> np.ndarray:
    w_hidden, b_hidden, w_output, b_output = _unpack_layers(space, weights)
    features = space.expand(points)
    hidden = np.maximum(0, features @ w_hidden + b_hidden)
    errors = (sigmoid(hidden @ w_output + b_output) - points[:, -1]) / len(points)
    deltas = errors[:, None] * w_output * (hidden > 0)
    gradients = (
        (features.T @ deltas).ravel(),
        deltas.sum(axis=0),
        errors @ hidden,
        [errors.sum()],
    )
    return np.concatenate(gradients)
