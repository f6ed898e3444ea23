"""Output locations and writers for job tables and reports."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sheafline import __version__
from sheafline.sources.storage import (
    claim_output_path,
    fingerprint_path,
    get_shared_folder,
    write_text,
)
from sheafline.sources.tables import get_table_path

logger = logging.getLogger(__name__)

HOME_SETTING = "spark.sheafline.home"

# Standard CSV: write a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_home_folder(spark: SparkSession) -> str:
    """Return the default output and model root: ``HOME_SETTING``, or a path in shared storage."""
    return spark.conf.get(HOME_SETTING, None) or f"{get_shared_folder(spark)}/sheafline"


class OutputStore:
    """Writes named outputs to the output folder of a job run.

    A rerun overwrites the previous output of the same name, but never data that no job wrote.
    If no folder is given, a new one is used under the home folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        if folder is None:
            folder = f"{get_home_folder(spark)}/runs/{uuid.uuid4().hex}"
            logger.info("outputs go to %s", folder)
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        self._replace(name, df.write.format("parquet").partitionBy(*partition_by))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a folder of UTF-8 CSV files with headers."""
        writer = df.write.format("csv").options(**CSV_OPTIONS)
        self._replace(name, writer.partitionBy(*partition_by))

    def small_csv(self, name: str, df: DataFrame) -> None:
        """Write a small DataFrame as a single CSV file, preserving row order."""
        self.csv(name, df.coalesce(1))

    def json_lines(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per row, including null fields."""
        self._replace(name, df.write.format("json").option("ignoreNullFields", False))

    def report(self, name: str, content: Mapping) -> None:
        """Write a small nested summary to a single file, ``<name>.json``."""
        text = json.dumps(content, indent=2, ensure_ascii=False)
        write_text(
            self.spark,
            claim_output_path(self.spark, self.path(f"{name}.json")),
            text + "\n",
        )

    def _replace(self, name: str, writer: DataFrameWriter) -> None:
        overwrite_writer = writer.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        overwrite_writer.save(claim_output_path(self.spark, self.path(name)))


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> OutputStore:
    """Open the store that jobs use to share the cleaned table and saved models.

    By default the store is keyed by a fingerprint of the input records, so a model is never
    served for a dataset other than the one it was trained on.
    """
    if store_dir is None:
        fingerprint = fingerprint_path(spark, get_table_path(data_dir, "crop_records"))
        store_dir = f"{get_home_folder(spark)}/stores/{__version__}-{fingerprint}"
    return OutputStore(spark, store_dir)
