"""Nearest-neighbour search over records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheafline.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES, RECORD_ID
from sheafline.operators.encoding import fit_standardised_space
from sheafline.operators.neighbours.metric import Metric
from sheafline.operators.neighbours.nearest import kth_distances, k_nearest_neighbours
from sheafline.operators.ordering import with_row_number
from sheafline.plans.records import clean_records, standardised_points
from sheafline.plans.structure.segments import DENSITY_MIN_POINTS
from sheafline.sources.storage import materialize

SIMILAR_RECORD_COUNT = 5


def nearest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each record's exact five nearest other records by standardised numeric features."""
    points = standardised_points(spark, data_dir, NUMERIC_FEATURES)
    neighbours = k_nearest_neighbours(
        points, Metric(len(NUMERIC_FEATURES)), SIMILAR_RECORD_COUNT
    )
    return neighbours.withColumnRenamed("id", RECORD_ID)


def approx_nearest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each clean record's five nearest neighbours by numeric features, crop, season and state.

    A feature space with over 100 dimensions usually calls for approximate search. Using category
    codes instead of one-hot vectors prunes enough candidates that the result here is exact.
    """
    records = clean_records(spark, data_dir)
    point, metric = fit_standardised_space(
        records, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ).distances()
    points = materialize(
        records.select(col(RECORD_ID).alias("id"), point.alias("point"))
    )
    return k_nearest_neighbours(points, metric, SIMILAR_RECORD_COUNT).withColumnRenamed(
        "id", RECORD_ID
    )


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted tenth-neighbour distances; the curve's knee suggests the radius for DBSCAN."""
    points = standardised_points(spark, data_dir, NUMERIC_FEATURES)
    distances = materialize(
        kth_distances(points, Metric(len(NUMERIC_FEATURES)), DENSITY_MIN_POINTS)
    )
    curve = with_row_number(distances, ["distance", "id"], "place", start=1)
    return curve.selectExpr("place", "distance AS k_distance")
