"""Tests for column pruning before scoring with a random forest that is too large to broadcast."""

from collections.abc import Callable

import pytest

from sheafline.plans.serving.dosage import optimize_dosage
from sheafline.plans.serving.what_if import sensitivity_curves
from sheafline.plans.training.comparison import train_and_compare_regressors
from sheafline.streaming.arrivals import stream_score_requests
from tests.support import (
    NOON,
    to_sorted_pandas,
    make_crop_record,
    routed_columns,
    write_table,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("routed")
    records = [
        make_crop_record(n, crop=f"Crop {n % 4}") | {"crop_yield": 1.0 + n % 4}
        for n in range(60)
    ]
    requests = [
        {"request_id": n, "kind": kind, "received_at": NOON, "crop": f"Crop {n}"}
        for n, kind in enumerate(["predict", "predict", "optimize"])
    ]
    write_table(data_dir, "farm_requests", requests)
    body = '{"records": [{"Crop": "Crop 1", "Area": 2}, {"Crop": "Crop 3", "Area": 8}]}'
    write_table(
        data_dir, "batch_requests", [{"batch_id": 1, "received_at": NOON, "body": body}]
    )
    return write_table(data_dir, "crop_records", records)


def capture_routed_columns(spark, data_dir: str, job: Callable, *keys: str) -> set[str]:
    """Return the columns last routed through a forest, asserting the job's output is unchanged."""
    expected = to_sorted_pandas(job(spark, data_dir), *keys)
    with routed_columns() as captured_columns:
        assert len(expected) and to_sorted_pandas(job(spark, data_dir), *keys).equals(
            expected
        )
    return captured_columns[-1] - {"predicted_yield"}


def test_sensitivity_curves_prune_unused_columns(spark, tables):
    columns = capture_routed_columns(
        spark, tables, sensitivity_curves, "request_id", "curve", "point_no"
    )
    assert columns == {"request_id", "area", "annual_rainfall", "fertilizer"}


def test_stream_scoring_prunes_unused_columns(spark, tables):
    columns = capture_routed_columns(spark, tables, stream_score_requests, "request_id")
    assert columns == {
        "request_id",
        "received_at",
        "crop",
        "area",
        "annual_rainfall",
        "fertilizer",
    }


def test_regressor_comparison_prunes_unused_columns(spark, tables):
    with routed_columns() as captured_columns:
        scores = to_sorted_pandas(train_and_compare_regressors(spark, tables), "model")
    assert scores.set_index("model")["mae"]["forest"] == pytest.approx(0)
    assert captured_columns[-1] == {"crop_yield", *scores["model"]}


def test_optimize_dosage_prunes_unused_columns(spark, tables):
    columns = capture_routed_columns(
        spark, tables, optimize_dosage, "request_id", "change_pct"
    )
    assert columns == {"request_id", "change_pct", "fertilizer", "pesticide"}
