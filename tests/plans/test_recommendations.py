"""Tests for crop recommendations from a random forest that is too large to broadcast."""

from sheafline.plans.serving.crops import recommend_crops
from tests.support import (
    NOON,
    to_sorted_pandas,
    make_crop_record,
    routed_columns,
    write_table,
)


def test_candidate_list_is_pruned_before_scoring(spark, tmp_path):
    records = [
        make_crop_record(n, crop=f"Crop {n % 10}") | {"crop_yield": 1.0 + n % 10}
        for n in range(80)
    ]
    request = {"request_id": 1, "kind": "recommend", "received_at": NOON}
    write_table(tmp_path, "farm_requests", [request])
    data_dir = write_table(tmp_path, "crop_records", records)
    expected = to_sorted_pandas(recommend_crops(spark, data_dir), "place")
    with routed_columns() as captured_columns:
        actual = to_sorted_pandas(recommend_crops(spark, data_dir), "place")
    assert len(actual) == 8 and actual.equals(expected)
    assert "crops" not in captured_columns[0]
