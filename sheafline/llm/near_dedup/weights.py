"""Compute TF-IDF shingle weights from exact, corpus-wide document frequencies.

Distinct texts are hash-partitioned into blocks. Each block counts its shingles and sends each hash
range to a shard as one packed row. The shard sums the counts and returns them in the same order.
Each shingle is therefore shuffled once per block regardless of its frequency, and the returned rows
do not need to include the hashes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.llm.near_dedup.options import NearDedupOptions
from sheafline.llm.near_dedup.sampling import WeightedSampler, compute_band_keys
from sheafline.llm.near_dedup.shingles import hash_shingles
from sheafline.llm.texts import (
    CaseFolder,
    lengths_to_offsets,
    pack_binary_column,
    iter_text_slices,
    unpack_binary_column,
)
from sheafline.operators.bounded import broadcast, group_by_task

_VECTORS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": pa.int64(),
        "total": pa.float64(),
        "shared": pa.float64(),
        "size": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)

# The shard implies a hash's high bits, so the low six bytes distinguish it among a million others.
_SENT_BYTES = 6
_MIN_BLOCK_BYTES = 1 << 18


def compute_tfidf_vectors(
    texts: DataFrame, total_bytes: int, documents: int, options: NearDedupOptions
) -> DataFrame:
    """Vectorize the output of ``with_duplicate_counts``, keeping distinct texts that may have duplicates.

    A shingle that occurs ``tf`` times in a text and in ``df`` of ``N`` documents has weight
    ``tf * (1 + ln(N / df) / ln N)``. Bounding the IDF between 1 and 2 prevents a heavily duplicated
    text from being outweighed by the few words that differ in each copy.

    Texts can overlap only in their ``shared`` shingles, those that also occur in another text. If
    their fraction of a text's ``total`` weight meets the threshold, its row includes these
    ``shingles``, their ``weights`` and count (``size``), and its LSH ``bands``. Otherwise the text is
    kept only if it has exact duplicates. ``doc_id`` is the smallest id among the exact duplicates.
    """
    spark = texts.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
    )
    num_tasks = max(1, parallelism, math.ceil(total_bytes / options.block_bytes))
    vectorizer = broadcast(
        spark, _TfidfVectorizer(options, documents, shards=num_tasks)
    )

    # Merging before the shuffle also collapses duplicate rows that have the same id.
    merged = texts.mapInArrow(_merge_batches, texts.schema)
    block_id = pmod(xxhash64("digest"), lit(num_tasks)).cast("int")
    blocks = group_by_task(merged.withColumn("task", block_id), num_tasks)
    partial_counts = blocks.applyInArrow(
        lambda block: vectorizer.value.count(block),
        "task int, block int, hashes binary, counts binary",
    )
    doc_freqs = group_by_task(partial_counts, num_tasks).applyInArrow(
        _sum_document_frequencies, "task int, shard int, df binary"
    )
    return blocks.cogroup(group_by_task(doc_freqs, num_tasks)).applyInArrow(
        lambda block, shard_freqs: vectorizer.value.weigh(block, shard_freqs),
        from_arrow_schema(_VECTORS_SCHEMA),
    )


class _TfidfVectorizer:
    """Vectorizes a block of texts in two passes: counting shingles, then weighting them."""

    def __init__(self, options: NearDedupOptions, documents: int, shards: int):
        self._options = options
        self._documents = documents
        self._shards = shards
        self._folder = CaseFolder()
        self._sampler = WeightedSampler(options.bands * options.band_rows)

    def count(self, block: pa.Table) -> pa.Table:
        """Return the block's sorted distinct shingles and their document counts, one row per shard."""
        texts = _merge_duplicates(block)
        hashes, text_indices, _ = self._postings(texts)
        run_starts = _find_run_starts(hashes)
        counts = np.add.reduceat(texts["copies"].to_numpy()[text_indices], run_starts)
        shards = ((hashes[run_starts] >> 32) * np.uint64(self._shards) >> 32).astype(
            np.int32
        )
        offsets = np.append(_find_run_starts(shards), len(shards))
        truncated_hashes = (
            hashes[run_starts].view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES].ravel()
        )
        return pa.table(
            {
                "task": shards[offsets[:-1]],
                "block": pa.repeat(block["task"][0], len(offsets) - 1),
                "hashes": pack_binary_column(truncated_hashes, offsets * _SENT_BYTES),
                "counts": pack_binary_column(counts, offsets),
            }
        )

    def weigh(self, block: pa.Table, shard_freqs: pa.Table) -> pa.Table:
        """Compute the block's output rows for ``compute_tfidf_vectors``."""
        texts = _merge_duplicates(block)
        copies = texts["copies"].to_numpy()
        hashes, text_indices, term_freqs = self._postings(texts)
        doc_freqs, _ = unpack_binary_column(
            shard_freqs.sort_by("shard")["df"], np.int64
        )
        doc_freqs = np.repeat(
            doc_freqs, np.diff(_find_run_starts(hashes), append=len(hashes))
        )
        idf = 2 - np.log(doc_freqs) / math.log(max(2, self._documents))
        weights = (term_freqs * idf).astype(np.float32)
        total_weight = np.bincount(text_indices, weights, len(texts))

        shared_indices = np.flatnonzero(doc_freqs > copies[text_indices])
        shared_weight = np.bincount(
            text_indices[shared_indices], weights[shared_indices], len(texts)
        )
        can_match = (shared_weight > 0) & self._options.reached(
            shared_weight, total_weight, shared_weight
        )
        shared_indices = shared_indices[can_match[text_indices[shared_indices]]]
        shared_indices = shared_indices[
            np.argsort(text_indices[shared_indices], kind="stable")
        ]
        sizes = np.bincount(text_indices[shared_indices], minlength=len(texts))
        hashes = hashes[shared_indices]
        weights = weights[shared_indices]
        offsets = lengths_to_offsets(sizes)

        # Collapse each text's unshared shingles into one feature, which preserves all similarities.
        unshared_features = unpack_binary_column(texts["digest"], np.uint64)[0][::2]
        end_offsets = offsets[1:][can_match]
        unshared_weight = np.maximum(total_weight - shared_weight, 1e-9)
        samples = self._sampler.sample(
            np.insert(hashes, end_offsets, unshared_features[can_match]),
            np.insert(weights, end_offsets, unshared_weight[can_match]),
            lengths_to_offsets(sizes[can_match] + 1),
        )
        bands = pa.ListArray.from_arrays(
            lengths_to_offsets(can_match * self._options.bands),
            compute_band_keys(samples, self._options.bands).ravel(),
        )
        columns = [
            total_weight,
            shared_weight,
            sizes,
            pack_binary_column(hashes, offsets),
            pack_binary_column(weights, offsets),
            bands,
        ]
        vectors = pa.table(
            [texts["digest"], texts["doc_id"], *columns], schema=_VECTORS_SCHEMA
        )
        return vectors.filter(can_match | (copies > 1))

    def _postings(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (shingle, text) pairs sorted by shingle, with their term frequencies."""
        chunks = (self._folder.fold(chunk) for chunk in iter_text_slices(texts["text"]))
        hashes, counts = zip(
            *(hash_shingles(chunk, self._options.shingle_words) for chunk in chunks)
        )
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.concatenate(counts)
        )[order]
        hashes = hashes[order]
        # Sorting text indices within each hash afterwards is several times faster than a stable sort.
        run_ids = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
        pairs = np.sort(run_ids << 32 | text_indices)
        run_starts = _find_run_starts(pairs)
        return (
            hashes[run_starts],
            pairs[run_starts].astype(np.int32),
            np.diff(run_starts, append=len(pairs)),
        )


def _sum_document_frequencies(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the document frequencies of each block's shingles."""
    counts, offsets = unpack_binary_column(shard["counts"], np.int64)
    hashes = np.zeros((len(counts), 8), np.uint8)
    hashes[:, :_SENT_BYTES] = unpack_binary_column(shard["hashes"], np.uint8)[
        0
    ].reshape(-1, _SENT_BYTES)
    _, shingle_ids = np.unique(hashes.view(np.uint64).ravel(), return_inverse=True)
    doc_freqs = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    return pa.table(
        {
            "task": shard["block"],
            "shard": shard["task"],
            "df": pack_binary_column(doc_freqs, offsets),
        }
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _merge_duplicates(texts: pa.Table) -> pa.Table:
    text_row_indices = pa.array(
        np.arange(len(texts)), mask=texts["text"].is_null().to_numpy()
    )
    indexed = texts.drop_columns("text").append_column("row", text_row_indices)
    merged = indexed.group_by("digest", use_threads=False).aggregate(
        [("doc_id", "min"), ("copies", "sum"), ("row", "min")]
    )
    return pa.table(
        {
            "digest": merged["digest"],
            "doc_id": merged["doc_id_min"],
            "copies": merged["copies_sum"],
            "text": texts["text"].take(merged["row_min"]),
        }
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
