"""Principal component analysis (PCA) from a single covariance aggregation."""

import itertools
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, lit

from sheafline.operators.scaling import Scaler


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components of the scaled features, ordered by descending variance.

    Each row of ``components`` is a unit vector, signed so that its largest-magnitude weight is
    positive. ``variances`` are population variances, with divisor n.
    """

    scaler: Scaler
    components: np.ndarray
    variances: np.ndarray
    row_count: int

    @classmethod
    def of(
        cls, scaler: Scaler, covariance: np.ndarray, row_count: int
    ) -> "PrincipalComponents":
        """Decompose the population covariance of the scaler's features."""
        variances, eigenvectors = np.linalg.eigh(covariance)
        order = np.argsort(-variances, kind="stable")
        components = eigenvectors.T[order]
        dominant = components[np.arange(len(order)), np.abs(components).argmax(axis=1)]
        return cls(
            scaler,
            components * np.sign(dominant)[:, None],
            variances[order].clip(0),
            row_count,
        )

    @property
    def eigenvalues(self) -> np.ndarray:
        """The components' sample variances, with divisor n - 1."""
        return self.variances * self.row_count / max(1, self.row_count - 1)

    @property
    def variance_ratios(self) -> np.ndarray:
        """The fraction of total variance explained by each component."""
        return self.variances / (self.variances.sum() or 1.0)

    @property
    def loadings(self) -> np.ndarray:
        """The components, each scaled by the square root of its eigenvalue."""
        return self.components * np.sqrt(self.eigenvalues)[:, None]

    def needed_for(self, variance_ratio: float) -> int:
        """Return the number of leading components needed to explain this fraction of variance."""
        return int(np.argmax(np.cumsum(self.variance_ratios) >= variance_ratio)) + 1

    def reconstruction_error(self, n_components: int) -> float:
        """Return the training mean squared error per feature using the first ``n_components``."""
        return float(self.variances[n_components:].sum() / len(self.variances))

    def scores(self) -> list[Column]:
        """Return one score column per component, computed from the unscaled input columns."""
        features = self.scaler.scaled()
        return [
            reduce(
                operator.add,
                (value * weight for value, weight in zip(features, component)),
            )
            for component in self.components.tolist()
        ]


def scaled_covariance(df: DataFrame, scaler: Scaler) -> tuple[np.ndarray, int]:
    """Return the population covariance matrix of the scaled features and the row count."""
    names = scaler.columns
    pairs = itertools.combinations_with_replacement(names, 2)
    covariances = [
        f"coalesce(covar_pop(`{first}`, `{second}`), 0)" for first, second in pairs
    ]
    count, *upper = (
        df.select(scaler.scaled()).selectExpr("count(*)", *covariances).collect()[0]
    )
    matrix = np.zeros((len(names), len(names)))
    matrix[np.triu_indices(len(names))] = upper
    return matrix + np.triu(matrix, 1).T, count


def pca_projection_columns(df: DataFrame, scaler: Scaler) -> list[Column]:
    """Return centred ``pc1`` and ``pc2`` columns and their explained variance ratios.

    The ratios are null if the total variance is zero.
    """
    pca = PrincipalComponents.of(scaler, *scaled_covariance(df, scaler))
    scores = pca.scores()[:2]
    means = df.agg(*map(avg, scores)).first()
    ratios = pca.variance_ratios.tolist() if pca.variances.any() else [None, None]
    return [
        *((scores[i] - means[i]).alias(f"pc{i + 1}") for i in (0, 1)),
        *(lit(ratios[i]).cast("double").alias(f"pc{i + 1}_ratio") for i in (0, 1)),
    ]


def explained_variance_ratio(
    covariance: np.ndarray, directions: np.ndarray
) -> float | None:
    """Return the R2 of regressing the last variable on the others projected onto ``directions``."""
    if covariance[-1, -1] == 0:
        return None
    target_cov = directions @ covariance[:-1, -1]
    score_cov = directions @ covariance[:-1, :-1] @ directions.T
    explained = (
        target_cov @ np.linalg.pinv(score_cov, 1e-13, hermitian=True) @ target_cov
    )
    return float(explained / covariance[-1, -1])
