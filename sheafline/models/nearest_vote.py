"""Exact k-nearest-neighbours classification by majority vote."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, array_size, col

from sheafline.operators.bounded import require_rows
from sheafline.operators.encoding import FeatureSpace
from sheafline.operators.neighbours.index import NeighbourIndex
from sheafline.operators.neighbours.nearest import index_deduplicated_points


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN classifier backed by a distributed index of training rows and their 0/1 labels."""

    space: FeatureSpace
    index: NeighbourIndex
    key: str
    label: str
    voters: int

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return each row's key, label, votes for 1 (``high_votes``) and ``predicted`` label."""
        point, _ = self.space.distances()
        query_df = rows.select(self.key, point, self.label).toDF("id", "point", "label")
        positive_votes = array_size(array_remove("neighbours.label", 0))
        return self.index.nearest(self.voters, query_df).select(
            col("id").alias(self.key),
            col("label").cast("int").alias(self.label),
            positive_votes.alias("high_votes"),
            (2 * positive_votes > self.voters).cast("int").alias("predicted"),
        )


def fit_nearest_vote(
    rows: DataFrame, key: str, space: FeatureSpace, label: str, voters: int = 5
) -> KnnClassifier:
    """Index the training rows. Distance ties are broken in favour of the lower key."""
    require_rows(space.row_count)
    point, metric = space.distances()
    train_df = rows.select(
        col(key).alias("id"), point.alias("point"), col(label).alias("label")
    )
    return KnnClassifier(
        space, index_deduplicated_points(train_df, metric, voters), key, label, voters
    )
