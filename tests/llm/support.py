"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheafline.llm.statements import load_job_sql
from sheafline.llm.tables import SCHEMAS
from sheafline.operators.bounded import create_local_dataframe
from tests.support import assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row hash version digest task count place size piece matches chunk blob draw dropped"


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate space-separated random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("extra")))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting extra columns."""
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_duckdb(spark: SparkSession, job: Callable, data_dir: str) -> None:
    """Assert that the job's output matches the result of running its SQL in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(load_job_sql(job)).to_arrow_table()
    assert len(expected) > 0
    assert_same_rows(job(spark, data_dir).toArrow(), expected)
