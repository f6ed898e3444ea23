"""k-means returns the requested number of clusters."""

import numpy as np
from pyspark.sql.functions import col

from sheafline.models import kmeans
from sheafline.operators.matrices import packed_blocks
from tests.support import make_points_df


def test_reinitialises_empty_clusters(spark, monkeypatch):
    original_seed = kmeans._seed

    def seed_with_empty_cluster(points, weights, centres, count, rng):
        if len(centres) == 1:
            return np.array([[0.0], [10.0], [1e6]])
        return original_seed(points, weights, centres, count, rng)

    monkeypatch.setattr(kmeans, "_seed", seed_with_empty_cluster)
    df = make_points_df(
        spark, np.repeat([[0.0], [10.0], [20.0]], 5, axis=0), np.arange(15)
    )
    with packed_blocks(df, "id", col("point"), 15) as blocks:
        assert sorted(kmeans.fit_kmeans(blocks, [3])[3].centres.ravel()) == [0, 10, 20]
