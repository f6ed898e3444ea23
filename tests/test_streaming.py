"""Test that streaming jobs match batch results regardless of input batching and restarts."""

import math
import os
from datetime import timedelta
from pathlib import Path

import pytest

from sheafline.plans.anomalies.detectors import isolation_forest_scores
from sheafline.plans.statements import load_job_sql
from sheafline.streaming import arrivals
from tests.support import (
    NOON,
    to_sorted_pandas,
    make_crop_record,
    read_report,
    write_table,
)

DELIVERIES = [
    [
        make_crop_record(1),
        make_crop_record(2, crop=" Oats\t", area=-3.0),
        make_crop_record(3, crop="Rye"),
        make_crop_record(4, season=""),
    ],
    [make_crop_record(5, area=math.nan)],
    [
        make_crop_record(6, crop="oats"),
        make_crop_record(7, reported_at=NOON - timedelta(days=900)),
        make_crop_record(8, crop_year=None),
    ],
]


def remove_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before that batch commits."""
    (commits_dir,) = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    data_dir = write_table(tmp_path, "crop_records", [make_crop_record(1)])
    arrivals.stream_clean_records(spark, data_dir, data_dir)
    write_table(tmp_path, "crop_records", [make_crop_record(2)])
    os.utime(tmp_path / "crop_records.parquet" / "part-1.parquet", (1, 1))
    assert arrivals.stream_clean_records(spark, data_dir, data_dir).count() == 2


def test_row_counts_accumulate_without_double_counting_replayed_batches(
    spark, tmp_path
):
    for run_count, batch in enumerate(DELIVERIES, start=1):
        arrivals.stream_clean_records(
            spark, write_table(tmp_path, "crop_records", batch), str(tmp_path)
        )
        assert read_report(tmp_path / "cleaning.json") == {
            "rows_read": sum(map(len, DELIVERIES[:run_count])),
            "rows_dropped": run_count,
        }
        remove_last_commit(tmp_path)


def test_pointer_file_references_latest_totals(spark, tmp_path):
    for count in (1, 2):
        data_dir = write_table(tmp_path, "crop_records", [make_crop_record(count)])
        arrivals.stream_yield_totals(spark, data_dir, data_dir)
        current_path = tmp_path / "totals" / (tmp_path / "totals/CURRENT").read_text()
        assert spark.read.parquet(str(current_path)).first().record_count == count


def test_restarted_anomaly_stream_reuses_model_without_explicit_model_store(
    spark, tmp_path
):
    initial_records = [
        make_crop_record(n, area=100.0 + n, crop_yield=2 + math.sin(n))
        for n in range(50)
    ]
    new_records = [
        initial_records[0] | {"record_id": 50},
        *(make_crop_record(n, area=9e3 * n) for n in range(51, 99)),
    ]
    for batch in (initial_records, new_records):
        data_dir = write_table(tmp_path, "crop_records", batch)
        scores = to_sorted_pandas(
            arrivals.stream_anomaly_screen(spark, data_dir, data_dir), "record_id"
        )
    assert len(scores) == 99 and scores["score"][0] == scores["score"][50]


def test_anomaly_stream_scores_new_records_without_refitting(spark, tmp_path):
    initial_records = [
        make_crop_record(n, area=100.0 + n, crop_yield=2 + math.sin(n))
        for n in range(200)
    ]
    data_dir = write_table(tmp_path, "crop_records", initial_records)
    batch_scores = to_sorted_pandas(
        isolation_forest_scores(spark, data_dir, data_dir), "record_id"
    )
    arrivals.stream_anomaly_screen(spark, data_dir, data_dir, data_dir)
    anomalous_records = [
        make_crop_record(200, area=1.0, crop_yield=900.0),
        make_crop_record(201, area=0.0),
        make_crop_record(202, pesticide=math.inf),
    ]
    write_table(tmp_path, "crop_records", anomalous_records)
    stream_scores = to_sorted_pandas(
        arrivals.stream_anomaly_screen(spark, data_dir, data_dir, data_dir), "record_id"
    )
    assert stream_scores[:200][list(batch_scores)].equals(batch_scores)
    assert stream_scores["is_outlier"][200] and stream_scores["filled_count"][
        200:
    ].tolist() == [0, 2, 2]
