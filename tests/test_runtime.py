"""Test shared storage, the CLI, query plans and empty input handling."""

from types import SimpleNamespace

import pandas as pd
import pytest

from sheafline import cli
from sheafline.catalog import JOBS
from sheafline.sources.storage import (
    SHARED_FOLDER_SETTING,
    scratch_table,
    get_shared_folder,
)
from tests.support import make_crop_record, write_table


def test_scratch_tables_use_configured_shared_folder(spark):
    (file,) = scratch_table(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_does_not_overwrite_user_files(spark, tiny_tables, tmp_path):
    notes_path = tmp_path / "feature_names" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("kept by hand")
    with pytest.raises(FileExistsError, match="will not be replaced"):
        JOBS["encode_categories"](spark, tiny_tables, str(tmp_path))
    assert notes_path.read_text() == "kept by hand"


def test_cli_lists_and_runs_jobs(spark, tiny_tables, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    cli.main(["encode_categories", tiny_tables, "--output-dir", str(tmp_path)])
    assert (
        len(pd.read_parquet(tmp_path / "result"))
        == JOBS["classify_zones"](spark, tiny_tables).count()
    )
    assert (tmp_path / "feature_names/_SUCCESS").exists()


def test_plan_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, tiny_tables, capsys
):
    JOBS["classify_zones"](spark, tiny_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(crop_yield" in plan
    assert not any(
        term in plan for term in ("production", "regexp_replace", "Exchange", "Python")
    )


def test_training_leaves_nothing_cached(spark, tiny_tables):
    JOBS["lasso_coefficients"](spark, tiny_tables)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_empty_table_produces_empty_summaries(spark, tmp_path):
    data_dir = write_table(tmp_path, "crop_records", [])
    assert JOBS["duplicate_records"](spark, data_dir).collect() == [(0, 0, 0)]
    assert JOBS["records_metadata"](spark, data_dir).first()[:8] == (
        0,
        [],
        [],
        [],
        0,
        0,
        0,
        None,
    )
    assert JOBS["dashboard_summary"](spark, data_dir).first().yield_counts == [0] * 12
    assert [
        row[2:] for row in JOBS["correlation_matrix"](spark, data_dir).collect()
    ] == [(0, None)] * 36
    for name in (
        "iqr_outlier_report",
        "box_statistics",
        "split_train_test",
        "nearest_records",
    ):
        assert JOBS[name](spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "name", ["train_yield_forest", "neural_net_high_yield", "kmeans_sweep"]
)
def test_training_raises_without_valid_rows(spark, tmp_path, name):
    with pytest.raises(ValueError, match="no rows"):
        JOBS[name](
            spark,
            write_table(tmp_path, "crop_records", [make_crop_record(1, area=None)]),
        )
