"""Split tokenized documents into pieces that fit a sequence, and pack them into sequences."""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.llm.frames import digest, sanitize_text, salted_join, materialize
from sheafline.llm.packing.best_fit import pack_best_fit
from sheafline.llm.packing.tokens import (
    ID_BYTES,
    SerializableTokenizer,
    serialize_token_ids,
)
from sheafline.llm.texts import iter_text_slices
from sheafline.operators.bounded import broadcast

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset within the document,
    ``length``, and ``ids`` as little-endian uint32 values. A null or empty text yields only the EOS
    token. Rows with a null or duplicate ``doc_id`` are processed normally, other columns are
    ignored, and empty input gives empty output. Only the driver needs access to the tokenizer file.
    """
    tokenizer = broadcast(
        docs.sparkSession,
        SerializableTokenizer(Path(tokenizer_file).read_text("utf-8")),
    )
    eos_bytes = serialize_token_ids([eos_id])
    bytes_per_piece = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_text_slices(batch["text"]):
                rows = []
                for text, doc_id in zip(texts.to_pylist(), doc_ids):
                    ids = tokenizer.value.encode(text) + eos_bytes
                    for piece, offset in enumerate(range(0, len(ids), bytes_per_piece)):
                        piece_ids = ids[offset : offset + bytes_per_piece]
                        rows.append(
                            (
                                doc_id,
                                piece,
                                piece * capacity,
                                len(piece_ids) // ID_BYTES,
                                piece_ids,
                            )
                        )
                yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)

    text = sanitize_text("text").cast("binary").alias("text")
    texts = docs.select(col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECES_SCHEMA))


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack the output of ``tokenize_into_pieces`` and assemble the sequences.

    Returns ``sequence_id``, ``ids``, and ``members``: the ordered ``(offset, length, doc_id, piece)``
    of each piece, used to build attention masks. Token ids are joined back only after packing.
    """
    pieces = materialize(pieces.withColumn("content", digest("ids")))
    placements = materialize(
        pack_best_fit(pieces.select("doc_id", "piece", "length", "content"), capacity)
    )
    contents = pieces.select("content", "ids").dropDuplicates(["content"])
    member = struct("offset", "length", "doc_id", "piece").alias("member")
    joined = salted_join(placements, contents, "content", "sequence_id")
    parts = sort_array(collect_list(struct(member, "ids"))).alias("parts")
    sequences = joined.groupBy("sequence_id").agg(parts)
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.member").alias("members")
    )
