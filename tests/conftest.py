"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sheafline.operators import bounded, matrices
from sheafline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    """Path to the sample dataset with 1,000 return records."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Path to the sample dataset with 10,000 return records, enough to train models."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower the size limits so that small inputs exercise splitting, salting and merging."""
    monkeypatch.setattr(bounded, "TASK_ROWS", 60)
    monkeypatch.setattr(matrices, "BLOCK_ROWS", 60)
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 2_000)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
