"""Link similar texts that share an LSH band, without enumerating every pair in a bucket.

The first pass compares each bucket's members with a pivot, its most representative member. This
resolves near-duplicate groups of any size in linear time. If a bucket still spans several
components, the members outside its largest component are compared with all its members, one tile at
a time, in tasks that emit only a spanning forest. The resulting components are identical to those
from verifying every pair in every bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, least, struct, when

from sheafline.llm.frames import salted_join, materialize
from sheafline.llm.near_dedup.options import NearDedupOptions
from sheafline.llm.texts import lengths_to_offsets, concat_ranges, unpack_binary_column
from sheafline.operators.graphs.components import connected_components, relabel
from sheafline.operators.joins import Lookup

# Per-text overhead added to the shingle count, so that tiles of short texts also stay small.
_TEXT_OVERHEAD = 500


def find_linked_components(vectors: DataFrame, options: NearDedupOptions) -> Lookup:
    """Map each linked ``node`` (a ``doc_id`` from ``compute_tfidf_vectors``) to its ``component``."""
    vectors = vectors.filter("size > 0").drop("digest")
    texts = vectors.select("doc_id", "total", "shared", "size", "bands")
    texts = texts.withColumn("component", col("doc_id"))
    links = _verify_candidates(_find_pivot_candidates(texts, options), vectors, options)
    components = connected_components(links)
    labeled_texts = materialize(
        relabel(texts, "component", components, spread_by="doc_id")
    )
    extra_links = _verify_candidates(
        _find_split_bucket_candidates(labeled_texts), vectors, options
    )
    return (
        components
        if extra_links.isEmpty()
        else connected_components(links.union(extra_links))
    )


def _explode_buckets(texts: DataFrame) -> DataFrame:
    return texts.withColumn("bucket", explode("bands")).drop("bands")


def _find_pivot_candidates(texts: DataFrame, options: NearDedupOptions) -> DataFrame:
    """For each pivot, return the bucket members whose similarity upper bound meets the threshold."""
    members = _explode_buckets(texts)
    unshared_ratio = (1 - col("shared") / col("total")).alias("oddness")
    pivot = F.min(struct(unshared_ratio, "doc_id", "total", "shared")).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot, count("*").alias("n")).filter("n > 1")
    members = salted_join(members, pivots, "bucket", "doc_id")
    max_overlap = least("shared", "pivot.shared")
    return members.filter(
        options.reached(max_overlap, col("total"), col("pivot.total"))
    ).selectExpr(
        "pivot.doc_id AS circle",
        "doc_id",
        "component",
        "size",
        "doc_id = pivot.doc_id AS is_probe",
        "doc_id != pivot.doc_id AS is_target",
    )


def _find_split_bucket_candidates(texts: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Buckets with the same largest component form one candidate group, identified by ``circle``.
    """
    members = _explode_buckets(texts)
    component_counts = members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias("circle")
    split_buckets = (
        component_counts.groupBy("bucket")
        .agg(largest_component, count("*").alias("n"))
        .filter("n > 1")
    )
    return salted_join(members, split_buckets, "bucket", "doc_id").selectExpr(
        "circle",
        "doc_id",
        "component",
        "size",
        "component != circle AS is_probe",
        "true AS is_target",
    )


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, options: NearDedupOptions
) -> DataFrame:
    """Compare each group's probes and targets in a grid of tiles and return the links ``(a, b)``."""
    candidates = materialize(candidates.distinct())
    tile_fraction = (col("size") + _TEXT_OVERHEAD) / options.tile_shingles
    grid_sizes = candidates.groupBy("circle").agg(
        ceil(F.sum(when(col("is_probe"), tile_fraction))).alias("height"),
        ceil(F.sum(when(col("is_target"), tile_fraction))).alias("width"),
    )
    members = salted_join(
        candidates.drop("size"), grid_sizes.dropna(), "circle", "doc_id"
    )
    tiles_expr = """inline(concat(
        transform(if(is_probe, sequence(0, width - 1), array()),
            x -> struct(true AS probes, pmod(xxhash64(doc_id), height) AS y, x AS x)),
        transform(if(is_target, sequence(0, height - 1), array()),
            y -> struct(false AS probes, y AS y, pmod(xxhash64(doc_id), width) AS x))))"""
    tiled = vectors.join(members.hint("shuffle_hash"), "doc_id").selectExpr(
        "*", tiles_expr
    )
    grouped = tiled.groupBy("circle", "y", "x")
    return materialize(
        grouped.applyInArrow(
            lambda tile: _find_tile_links(tile, options), "a bigint, b bigint"
        )
    )


def _find_tile_links(tile: pa.Table, options: NearDedupOptions) -> pa.Table:
    """Compare each probe with the targets that share a band and are not yet connected to it."""
    doc_ids, total_weight, shared_weight = (
        tile[name].to_numpy() for name in ("doc_id", "total", "shared")
    )
    on_probe_side = tile["probes"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    component = tile["component"].to_numpy().copy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    weights, offsets = unpack_binary_column(tile["weights"], np.float32)
    vocabulary, shingle_ids = np.unique(
        unpack_binary_column(tile["shingles"], np.uint64)[0], return_inverse=True
    )
    sizes = np.diff(offsets)
    probe_weights = np.zeros(len(vocabulary), np.float32)
    links = []
    for probe in np.flatnonzero(on_probe_side):
        # A pair of probes appears in both directions, so order by id to compare it only once.
        is_candidate = (
            ~on_probe_side
            & (component != component[probe])
            & (~is_probe | (doc_ids > doc_ids[probe]))
        )
        is_candidate &= options.reached(
            np.minimum(shared_weight, shared_weight[probe]),
            total_weight,
            total_weight[probe],
        )
        targets = np.flatnonzero(is_candidate)
        targets = targets[(bands[targets] == bands[probe]).any(axis=1)]
        probe_slice = slice(*offsets[probe : probe + 2])
        target_positions = concat_ranges(offsets[targets], sizes[targets])
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[shingle_ids[target_positions]], weights[target_positions]
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, lengths_to_offsets(sizes[targets])[:-1], dtype=np.float64
        )
        matches = targets[
            options.reached(overlap, total_weight[targets], total_weight[probe])
        ]
        matched_components, first_indices = np.unique(
            component[matches], return_index=True
        )
        links += [
            (doc_ids[probe], target_id) for target_id in doc_ids[matches[first_indices]]
        ]
        component[np.isin(component, matched_components)] = component[probe]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])
