"""Incremental cross-document line deduplication using only Spark SQL functions.

The hashes of previously seen lines are stored as sorted runs: Parquet tables with the same
bucketing and sort order. Each batch shuffles only its own distinct hashes, anti-joins them against
every run, and writes the new hashes as another run. Leveled compaction keeps the number of runs
logarithmic in the number of batches.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from sheafline.llm.frames import (
    wrap_in_struct,
    digest,
    sanitize_text,
    materialize,
    union_all,
)
from sheafline.session import setting
from sheafline.sources.storage import list_committed_tables, create_scratch_folder

MIN_KEY_CHARS = 10

# Each bucket is sorted and merged by a single task. This many lines is about 200 MB per bucket.
BUCKET_LINES = 8_000_000

_ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Run(NamedTuple):
    """Metadata for a sorted run of the hashes first seen in batches ``first`` to ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    name: str

    @classmethod
    def named(cls, name: str) -> "Run":
        """Parse run metadata from a folder name."""
        return cls(*map(int, name.split("_")[1:5]), name)


class LineIndex:
    """An index of the line hashes from all processed batches, persisted across sessions.

    Level 0 holds one run per recent batch, up to ``fanout`` runs. Each deeper level holds one run
    covering up to ``fanout`` times as many batches as the previous level. Only committed runs are
    part of the index, so an interrupted job leaves it unchanged. Concurrent writers are not
    supported. ``buckets`` is fixed by the first batch and defaults to the number of shuffle
    partitions; use ``choose_bucket_count`` to derive it from the expected index size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next((run.buckets for run in self.runs()), requested_buckets)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Other subfolders are obsolete and safe to delete."""
        committed_runs = map(
            Run.named, list_committed_tables(self._spark, self._folder)
        )
        active_runs: list[Run] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add_batch(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch and return it deduplicated, in the ``drop_duplicate_lines`` output format.

        Batch ids start at 0. A line is owned by the smallest ``doc_id`` in the first batch that
        contains it. Replaying a batch is idempotent and returns the same rows.
        """
        return _remove_lines(
            docs, self.repeats(materialize(_hash_lines(docs)), batch_id)
        )

    def repeats(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of ``(doc_id, hash)`` rows and return those owned by another document."""
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"the next batch is number {next_batch_id}, not {batch_id}"
            )
        if batch_id == next_batch_id:
            batch_run = self._add_run(lines, batch_id, self._compacted(runs))
        else:
            batch_run = next(run for run in runs if batch_id <= run.last)
        first_occurrences = self._read(batch_run).filter(col("batch") == batch_id)
        # Including doc_id in the join key avoids skew from lines that appear in every document.
        return lines.join(
            first_occurrences.hint("merge"), ["hash", "doc_id"], "left_anti"
        )

    def unseen(self, hashes: DataFrame, runs: Sequence[Run]) -> DataFrame:
        """Return the rows whose ``hash`` is not in any run, without shuffling the runs."""
        for run in runs:
            hashes = hashes.join(self._read(run).hint("merge"), "hash", "left_anti")
        return hashes

    def _add_run(self, lines: DataFrame, batch_id: int, runs: Sequence[Run]) -> Run:
        first_occurrences = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        new_hashes = self.unseen(
            first_occurrences.repartition(self._buckets, "hash"), runs
        )
        return self._write(
            new_hashes.withColumn("batch", lit(batch_id)), batch_id, batch_id, level=0
        )

    def _compacted(self, runs: list[Run]) -> list[Run]:
        """Compact a full level 0 into the first level with capacity for all preceding levels."""
        if sum(run.level == 0 for run in runs) < self._fanout:
            return runs
        level, last_batch = 1, runs[-1].last
        while True:
            runs_to_merge = [run for run in runs if run.level <= level]
            if last_batch - runs_to_merge[0].first + 1 < self._fanout ** (level + 1):
                break
            level += 1
        merged = union_all(map(self._read, runs_to_merge)).repartition(
            self._buckets, "hash"
        )
        return [
            *runs[: -len(runs_to_merge)],
            self._write(merged, runs_to_merge[0].first, last_batch, level),
        ]

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        run = Run.named(
            f"run_{first_batch}_{last_batch}_{level}_{self._buckets}_{uuid.uuid4().hex}"
        )
        writer = (
            df.write.format("parquet").bucketBy(self._buckets, "hash").sortBy("hash")
        )
        ordering_conf_key = "spark.sql.legacy.bucketedTableScan.outputOrdering"
        with self._table_name() as table, setting(
            self._spark, ordering_conf_key, "true"
        ):
            writer.saveAsTable(table, path=f"{self._folder}/{run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._folder}/{run.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (hash binary, doc_id bigint, batch int) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark reads bucketing metadata only from the catalog.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_duplicate_lines(docs: DataFrame, num_batches: int = 4) -> DataFrame:
    """Keep each line only in the document with the smallest ``doc_id`` that contains it.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``MIN_KEY_CHARS`` characters are always kept, as are duplicates within the owning document. The
    corpus is processed through a new ``LineIndex`` in ``num_batches`` ascending id ranges; the
    number of batches does not affect the result.

    Returns one row per input row, with a ``row`` struct of all input columns (regardless of name),
    plus ``kept_text``, ``n_lines`` and ``n_dropped``. A null or empty text counts as one empty line.
    Rows with the same id form one document and are not deduplicated against each other. Rows with a
    null id keep all their lines and do not affect other rows. Empty input produces empty output.
    """
    spark = docs.sparkSession
    lines = materialize(_hash_lines(docs))
    index = LineIndex(
        spark,
        create_scratch_folder(spark),
        buckets=choose_bucket_count(spark, lines.count()),
    )
    id_filters = _build_id_range_filters(lines, num_batches)
    duplicates = [
        index.repeats(lines.filter(id_filter), batch_id)
        for batch_id, id_filter in enumerate(id_filters)
    ]
    return _remove_lines(docs, union_all(duplicates))


def choose_bucket_count(spark: SparkSession, num_lines: int) -> int:
    """Return enough buckets for ``num_lines`` and full shuffle parallelism, up to Spark's limit."""
    min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max_buckets, max(min_buckets, math.ceil(num_lines / BUCKET_LINES)))


def _build_id_range_filters(lines: DataFrame, count: int) -> list[Column]:
    """Build filters that split the lines into ascending id ranges of roughly equal size."""
    probabilities = [i / count for i in range(1, count)]
    bounds = sorted(
        {int(bound) for bound in lines.approxQuantile("doc_id", probabilities, 0.01)}
    )
    if not bounds:
        return [lit(True)]
    bounds = [min(bound, 2**63 - 1) for bound in bounds]
    doc_id = col("doc_id")
    inner_filters = (
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)
    )
    return [doc_id <= bounds[0], *inner_filters, doc_id > bounds[-1]]


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Hash each line that meets the minimum length. ``version`` distinguishes texts sharing an id."""
    lines = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("version"), "text"
    )
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    trimmed_line = btrim("line", lit(_ASCII_WHITE_SPACE))
    lines = lines.select("doc_id", "version", numbered_lines).withColumn(
        "line", trimmed_line
    )
    # ``lower`` is much cheaper than ``translate``, but would also change non-ASCII letters.
    dedup_key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    eligible_lines = lines.filter(length("line") >= MIN_KEY_CHARS)
    return eligible_lines.select(
        "doc_id", "version", "line_no", digest(dedup_key).alias("hash")
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    dropped_lines = duplicates.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("dropped")
    )
    df = wrap_in_struct(
        docs, doc_id=col("doc_id").cast("bigint"), version=xxhash64("text")
    )
    # A hash join avoids sorting the texts; materializing the small side lets Spark split skewed keys.
    df = df.join(
        materialize(dropped_lines).hint("shuffle_hash"), ["doc_id", "version"], "left"
    ).select(
        "row",
        split(sanitize_text("row.text"), "\n").alias("lines"),
        coalesce("dropped", array().cast("array<int>")).alias("dropped"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return df.select(
        "row",
        array_join(transform(kept_indices, lambda i: get("lines", i)), "\n").alias(
            "kept_text"
        ),
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
    )
