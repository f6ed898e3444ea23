"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sheafline.llm.decontamination import drop_contaminated
from sheafline.llm.frames import materialize
from sheafline.llm.jobs import packing_plan
from sheafline.llm.language_id import fit_language_model, filter_by_language_score
from sheafline.llm.line_dedup import drop_duplicate_lines
from sheafline.llm.near_dedup.classes import drop_near_duplicates
from sheafline.llm.tables import read_table

# Random baseline: a 50/50 guess for both the language family and the language scores 0.25.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is not recognized by a model fitted on the corpus labels.

    Texts that are null or contain no letters are dropped. Scoring uses only the text, so unlabeled
    documents are kept if recognized, and duplicate rows are kept or dropped together.
    """
    return filter_by_language_score(docs, fit_language_model(docs), MIN_LANGUAGE_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and update ``n_chars``.

    All rows are kept, even if no lines remain. Rows with a null text or id are unchanged.
    """
    updated_row = col("row").withField("text", col("kept_text"))
    updated_row = updated_row.withField("n_chars", length("kept_text").cast("bigint"))
    row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return drop_duplicate_lines(docs).select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form a single cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``. Null texts are kept.

    Line dedup may have removed part of a quoted item, so the remaining lines are also matched.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), by_line=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
