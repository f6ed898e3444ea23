"""Tests that approximate models are independent of file layout, parallelism and task size."""

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from sheafline.catalog import JOBS
from sheafline.operators import bounded
from tests.support import write_table

PREDICTION_COLUMNS = {
    "kernel_svm_high_yield": "predicted",
    "one_class_outliers": "is_outlier",
    "hierarchical_clusters": "cuts",
    "kmeans_personas": "persona",
}


@pytest.fixture(scope="module")
def dealt_anew(small_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("dealt")
    records = pq.read_table(f"{small_tables}/crop_records.parquet").to_pylist()[::-1]
    return [
        write_table(data_dir, "crop_records", records[part::3]) for part in range(3)
    ][0]


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_predictions_are_partition_independent(
    spark, small_tables, dealt_anew, monkeypatch, name
):
    def collect_predictions(data_dir: str) -> dict:
        return dict(
            JOBS[name](spark, data_dir)
            .select("record_id", PREDICTION_COLUMNS[name])
            .collect()
        )

    expected = collect_predictions(small_tables)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(bounded, "TASK_ROWS", 900)
    assert collect_predictions(dealt_anew) == expected
