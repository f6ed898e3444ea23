"""Jobs that apply each corpus operator to its full input table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from sheafline.llm import secret_scan
from sheafline.llm.chat_formatting import format_conversations
from sheafline.llm.decontamination import find_benchmark_items, is_contaminated
from sheafline.llm.html_extraction.extraction import extract_main_text
from sheafline.llm.language_id import fit_language_model
from sheafline.llm.line_dedup import drop_duplicate_lines
from sheafline.llm.near_dedup.classes import cluster_near_duplicates
from sheafline.llm.packing.best_fit import pack_best_fit
from sheafline.llm.packing.pieces import tokenize_into_pieces
from sheafline.llm.personal_data import patterns
from sheafline.llm.personal_data.tagging import find_personal_data
from sheafline.llm.tables import read_table
from sheafline.llm.vector_search.search import quantize, top_inner_products

SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines already seen in earlier documents and hash the remaining text."""
    deduplicated_df = drop_duplicate_lines(_texts(spark, data_dir))
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("row.doc_id", "n_lines", "n_dropped", kept_sha256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its smallest id."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark matches and minimum edit distance.

    Short items are reported separately and excluded from ``n_matches`` and ``min_distance``.
    """
    matches_df = find_benchmark_items(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "row.doc_id",
        is_contaminated().alias("contaminated"),
        size("matches").alias("n_matches"),
        array_min("matches.distance").alias("min_distance"),
        "matches",
        "short_matches",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base rules."""
    findings_df = secret_scan.find_secrets(_texts(spark, data_dir), ["doc_id"])
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return findings_df.select("version.doc_id", *_summarize_spans(base_spans, kinds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs_df.filter(~is_held_out))
    predictions_df = docs_df.withColumn("predicted", model.predict(spark, col("text")))
    return predictions_df.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        col("predicted.lang").alias("lang_pred"),
        "predicted.score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text with boilerplate removed."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 other embeddings by quantized inner product."""
    vector = quantize("embedding", scale=1_024).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def formatted_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text segments and loss flags for each turn of correctly ordered conversations."""
    return format_conversations(
        read_table(spark, data_dir, "conversations")
    ).valid_turns()


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the pattern-based kinds."""
    findings_df = find_personal_data(_texts(spark, data_dir))
    base_spans = F.filter("spans", lambda span: span["kind"].isin(*patterns.KINDS))
    return findings_df.select("doc_id", *_summarize_spans(base_spans, patterns.KINDS))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in its packed training sequence."""
    return packing_plan(_texts(spark, data_dir), tokenizer_dir)


def packing_plan(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path, SEQUENCE_TOKENS)
    return pack_best_fit(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _summarize_spans(base_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return columns for the base spans' counts by kind and digest, plus all ``spans`` serialized."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    base_sha256 = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_spans, kinds),
        base_sha256,
        serialize_spans("spans").alias("spans"),
    ]
