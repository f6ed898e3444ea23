"""A fitted ensemble of one or more regression trees."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from sheafline.models.trees.nodes import ForestScorer, merged
from sheafline.models.trees.routing import predict_by_routing
from sheafline.models.trees.splits import SplitCandidates
from sheafline.operators import bounded
from sheafline.operators.matrices import apply_to_points, unpack


@dataclass(frozen=True)
class Forest:
    """Fitted trees, stored in a table because their size scales with the data.

    ``top`` holds only the nodes that were too large for one task, and their children. ``subtrees``
    holds the lower levels, as rows of a ``part`` ID and its ``packed`` nodes. ``parts`` maps each
    node in ``top`` to the part containing its subtree, or -1. ``gains`` is the squared error
    reduction per tree and feature, before any pruning.
    """

    candidates: SplitCandidates
    top: np.ndarray
    parts: np.ndarray
    subtrees: DataFrame
    node_count: int
    gains: np.ndarray
    max_depth: int

    def pruned(self, max_depth: int) -> "Forest":
        """Return a forest that predicts as if it had been trained with this depth limit."""
        return replace(self, max_depth=min(max_depth, self.max_depth))

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared error reduction, averaged over trees."""
        gains = self.gains[self.gains.any(axis=1)]
        totals = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0)
        return dict(
            zip(
                self.candidates.feature_names, (totals / (totals.sum() or 1.0)).tolist()
            )
        )

    def transform(
        self, rows: DataFrame, name: str, drop: Sequence[str] = ()
    ) -> DataFrame:
        """Add the mean prediction of the trees, computed from each row's raw columns.

        The forest is broadcast if it fits within the size limit; otherwise rows are routed to their
        subtrees. Both strategies give bit-identical predictions. Columns in ``drop`` are excluded
        from the result, so they do not need to be shuffled.
        """
        if self.node_count * ForestScorer.NODE_BYTES > bounded.BROADCAST_BYTES:
            trees = self.top, self.parts, self.subtrees
            return predict_by_routing(
                rows, name, drop, self.candidates, *trees, self._walker_of
            )
        broadcast_scorer = self._broadcast
        point = self.candidates.point()
        prediction = apply_to_points(
            lambda points: broadcast_scorer.value.predict(points), point
        )
        return rows.withColumn(name, prediction).drop(*drop)

    @property
    def _walker_of(self) -> partial[ForestScorer]:
        return partial(
            ForestScorer,
            candidates=self.candidates,
            trees=len(self.gains),
            max_depth=self.max_depth,
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        nodes = merged(self.top, *unpack([self.subtrees.toArrow()]))
        return bounded.broadcast(self.subtrees.sparkSession, self._walker_of(nodes))
