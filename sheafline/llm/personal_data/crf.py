"""A pairwise conditional random field on an arbitrary graph, with loopy belief propagation."""

from dataclasses import dataclass

import numpy as np

# A fixed iteration count keeps a text's labels independent of the other texts in its batch.
INFERENCE_ITERATIONS = 8

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.25
_PENALTY = 0.05


@dataclass(frozen=True)
class RandomField:
    """A graph with binary node features and typed edges.

    ``features`` has rows (node, feature); ``edges`` has rows (tail, head, type). ``shares`` weights
    each head-to-tail message, so that many repeated mentions do not outweigh a single source.
    """

    size: int
    features: np.ndarray
    edges: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class Potentials:
    """Log-potentials: unary by (feature, label), pairwise by (edge type, tail label, head label)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def beliefs(
        self, field: RandomField, iterations: int = INFERENCE_ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute approximate node and edge marginals by sum-product message passing."""
        tails, heads, types = field.edges
        unary = _sum_by_group(
            field.features[0], self.unary[field.features[1]], field.size
        )
        factors = np.exp(self.pairwise)[types]
        scores, to_heads, to_tails = unary, 0.0, 0.0
        for _ in range(iterations):
            from_tails = _softmax(scores[tails] - to_tails)
            from_heads = _softmax(scores[heads] - to_heads)
            to_heads = np.log(np.einsum("et,eth->eh", from_tails, factors))
            to_tails = (
                np.log(np.einsum("eh,eth->et", from_heads, factors))
                * field.shares[:, None]
            )
            scores = (
                unary
                + _sum_by_group(heads, to_heads, field.size)
                + _sum_by_group(tails, to_tails, field.size)
            )
        edge_beliefs = from_tails[:, :, None] * factors * from_heads[:, None, :]
        return _softmax(scores), edge_beliefs / edge_beliefs.sum(
            axis=(1, 2), keepdims=True
        )


def fit_potentials(
    field: RandomField,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
    edge_type_count: int,
) -> Potentials:
    """Maximize the L2-regularized likelihood with Adam, estimating expectations from the beliefs."""
    model = Potentials(
        np.zeros((feature_count, label_count)),
        np.zeros((edge_type_count, label_count, label_count)),
    )
    (nodes, features), (tails, heads, types) = field.features, field.edges
    node_targets = np.eye(label_count)[labels]
    edge_targets = node_targets[tails, :, None] * node_targets[heads, None, :]
    params = model.unary, model.pairwise.reshape(edge_type_count, -1)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        node_beliefs, edge_beliefs = model.beliefs(field)
        grads = (
            _sum_by_group(
                features, (node_targets - node_beliefs)[nodes], feature_count
            ),
            _sum_by_group(
                types,
                (edge_targets - edge_beliefs).reshape(-1, label_count**2),
                edge_type_count,
            ),
        )
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            regularized_grad = grad - _PENALTY * param
            m += 0.2 * (regularized_grad - m)
            v += 0.1 * (regularized_grad**2 - v)
            learning_rate = _LEARNING_RATE * min(
                1, 2 * (1 - step / (_TRAINING_STEPS + 1))
            )
            param += (
                learning_rate
                * m
                / (1 - 0.8**step)
                / (np.sqrt(v / (1 - 0.9**step)) + 1e-3)
            )
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, count) for column in rows.T])
