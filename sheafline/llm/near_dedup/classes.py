"""Cluster documents that are exact or near duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    octet_length,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from sheafline.llm.frames import (
    wrap_in_struct,
    digest,
    sanitize_text,
    salted_join,
    materialize,
    union_all,
)
from sheafline.llm.near_dedup.links import find_linked_components
from sheafline.llm.near_dedup.options import NearDedupOptions
from sheafline.llm.near_dedup.weights import compute_tfidf_vectors
from sheafline.operators.graphs.components import relabel
from sheafline.operators.joins import Lookup
from sheafline.operators.ordering import top_per_group

# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 64


def cluster_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row a ``class_id``: the smallest id in its cluster.

    Identical texts are always linked. Other texts are linked if they share an LSH band and their
    weighted similarity meets the threshold. Clusters are the connected components. Words are
    compared ignoring case and punctuation, and a text shorter than a shingle counts as one shingle.

    Null text is treated as empty, and texts without words match only exact duplicates. Repeated
    rows count as duplicates. Texts with the same smallest id share a cluster. Rows with a null id
    are excluded from matching and get a null ``class_id``. Other columns are ignored. Empty input
    produces empty output.
    """
    return _assign_cluster_ids(docs, options).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, options: NearDedupOptions = NearDedupOptions()
) -> DataFrame:
    """Return each cluster's row with the smallest id, unchanged, plus all rows with a null id.

    Ties between rows with the same id are broken by a content hash.
    """
    canonical_ids = (
        _assign_cluster_ids(docs, options)
        .filter("doc_id = class_id")
        .groupBy("doc_id")
        .count()
    )
    candidates = wrap_in_struct(docs, doc_id=_doc_id_column()).join(
        materialize(canonical_ids).hint("shuffle_hash"), "doc_id"
    )
    # Only the rare ids shared by multiple rows need the tie-breaking sort.
    resolved_ties = top_per_group(
        candidates.filter("count > 1"), ["doc_id"], [xxhash64(to_json("row"))], 1
    )
    deduplicated = (
        candidates.filter("count = 1").select("row").union(resolved_ties.select("row"))
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def with_duplicate_counts(
    texts: DataFrame, doc_sizes: DataFrame, max_bytes: int
) -> DataFrame:
    """Return the ``(digest, doc_id, text)`` rows with a non-null id and the ``copies`` each represents.

    ``doc_sizes`` holds the same rows with ``bytes`` in place of the text. When the duplicates of a
    text total more than ``max_bytes``, only the one with the smallest id is kept, and an extra row
    with null text carries the full count. This stops a large duplicate group from overloading a task.
    """
    groups = doc_sizes.filter("doc_id IS NOT NULL").groupBy("digest")
    groups = groups.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.sum("bytes").alias("bytes"),
    )
    oversized_groups = Lookup.measured(
        groups.filter(f"copies > 1 AND bytes > {max_bytes}").drop("bytes")
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    flagged = oversized_groups.select("digest", "doc_id AS first_id").join(
        texts_with_id, ["digest"], "doc_id", "left"
    )
    retained_texts = flagged.filter("first_id IS NULL OR doc_id = first_id").selectExpr(
        "digest", "doc_id", "if(first_id IS NULL, 1L, 0L) AS copies", "text"
    )
    return union_all([retained_texts, oversized_groups.table])


def _doc_id_column() -> Column:
    return col("doc_id").cast("bigint")


def _assign_cluster_ids(docs: DataFrame, options: NearDedupOptions) -> DataFrame:
    texts = docs.select(
        _doc_id_column(), sanitize_text("text").alias("text")
    ).withColumn("digest", digest("text"))
    row_bytes = (octet_length("text").cast("bigint") + _ROW_BYTES).alias("bytes")
    doc_sizes = materialize(texts.select("doc_id", "digest", row_bytes))
    total_bytes, num_docs = doc_sizes.agg(
        zeroifnull(F.sum("bytes")), count("doc_id")
    ).first()
    texts_with_counts = with_duplicate_counts(texts, doc_sizes, options.block_bytes)
    vectors = materialize(
        compute_tfidf_vectors(texts_with_counts, total_bytes, num_docs, options)
    )
    clusters = _get_component_min_ids(vectors, find_linked_components(vectors, options))
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    joined = salted_join(doc_sizes, clusters, "digest", "doc_id", "left")
    return joined.withColumn("class_id", class_id)


def _get_component_min_ids(vectors: DataFrame, components: Lookup) -> DataFrame:
    """Map each digest to the smallest id in its connected component."""
    texts = vectors.select("digest", "doc_id", col("doc_id").alias("component"))
    texts = materialize(relabel(texts, "component", components, spread_by="digest"))
    min_ids = texts.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return salted_join(texts, min_ids, "component", "doc_id").select(
        "digest", "class_id"
    )
