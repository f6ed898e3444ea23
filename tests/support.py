"""Test helpers for building small inputs, reading outputs and comparing results."""

import json
import math
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.models.trees import forest
from sheafline.operators import bounded
from sheafline.operators.bounded import create_local_dataframe
from sheafline.plans.statements import with_record_views
from sheafline.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def make_crop_record(record_id: int, **values) -> dict:
    """Build a complete synthetic crop record, overriding the defaults with ``values``."""
    return {
        "record_id": record_id,
        "crop": "Oats",
        "crop_year": 2020,
        "season": "Wet",
        "state": "North",
        "area": 100.0,
        "production": 200,
        "annual_rainfall": 1000.0,
        "fertilizer": 9000.0,
        "pesticide": 30.0,
        "crop_yield": 2.0,
        "reported_at": NOON,
    } | values


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append rows to an input table as one Parquet file and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def make_points_df(
    spark: SparkSession, points: np.ndarray, ids: np.ndarray
) -> DataFrame:
    """Build a DataFrame with ``id`` and ``point`` columns."""
    return create_local_dataframe(
        spark, zip(ids, points), "id bigint, point array<double>"
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def view(data_dir: str, name: str) -> pd.DataFrame:
    """Read a shared SQL view of the crop records in load order (by ``record_id``)."""
    return run_sql(
        data_dir, with_record_views(f"FROM {name} ORDER BY record_id")
    ).to_pandas()


def is_training(records: pd.DataFrame) -> pd.Series:
    """Return the training mask for an 80/20 train/test split of the given view rows."""
    return records["draw"].rank() > math.ceil(len(records) / 5)


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas and sort it by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def read_csv(directory: Path) -> pd.DataFrame:
    """Read and concatenate the CSV files in an output directory, in filename order."""
    parts = map(pd.read_csv, sorted(directory.glob("*.csv")))
    return pd.concat(filter(len, parts), ignore_index=True)


def read_json_lines(directory: Path) -> list[dict]:
    """Read all records from the JSON Lines files in an output directory."""
    return [
        json.loads(line)
        for file in directory.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def read_report(path: Path) -> dict:
    """Read a JSON report written by a job."""
    return json.loads(path.read_bytes())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order, column order and rounding error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    sort_columns = [f.name for f in actual.schema if not pa.types.is_floating(f.type)]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_columns]
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


@contextmanager
def shuffled_bytes() -> Iterator[list[int]]:
    """Capture the packed arrays' size in bytes for each repartition by task in this context."""
    sizes = []
    original_repartition = bounded.dealt_by_task

    def repartition_spy(df: DataFrame, num_tasks: int) -> DataFrame:
        if "packed" in df.columns:
            sizes.append(df.selectExpr("coalesce(sum(length(packed)), 0)").first()[0])
        return original_repartition(df, num_tasks)

    with mock.patch.object(bounded, "dealt_by_task", repartition_spy):
        yield sizes


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Call ``func`` and return its peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def routed_columns() -> Iterator[list[set[str]]]:
    """Treat every forest as too large to broadcast, and capture the columns routed for scoring."""
    column_sets = []
    original_predict = forest.predict_by_routing

    def predict_spy(*args: object) -> DataFrame:
        scored_df = original_predict(*args)
        column_sets.append(set(scored_df.columns))
        return scored_df

    with (
        mock.patch.object(bounded, "BROADCAST_BYTES", 0),
        mock.patch.object(forest, "predict_by_routing", predict_spy),
    ):
        yield column_sets
