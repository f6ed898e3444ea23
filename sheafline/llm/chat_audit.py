"""Round-trip audit of formatted conversations, to verify that rendering preserves their content."""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.pandas.types import from_arrow_schema

from sheafline.llm.chat_formatting import (
    CHAT_MARKUP,
    FormattedConversations,
    ChatTemplate,
    parse_turns,
    unescape_text,
)
from sheafline.llm.frames import union_all

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_faults": pa.int64(),
    }
)
_BATCH_ROWS = 1_000


def audit_conversations(
    formatted: FormattedConversations, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse the output of ``format_conversations`` into counts and checksums per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped segments included in the loss. Hashing cannot be split
    across tasks, so turns are streamed in order without loading a full conversation into memory.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        turns = (turn for chunk in chunks for turn in chunk.to_pylist())
        conversations = itertools.groupby(turns, itemgetter("conv_id"))
        rows = (
            (conv_id, *_AuditAccumulator(template).of(group))
            for conv_id, group in conversations
        )
        for batch_rows in itertools.batched(rows, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_AUDIT_SCHEMA)

    fault_counts = formatted.faults.groupBy("conv_id").agg(F.count("*").alias("faults"))
    turns = union_all([formatted.turns, fault_counts]).repartition("conv_id")
    sorted_turns = turns.sortWithinPartitions(
        "conv_id", asc_nulls_last("turn"), "segments"
    )
    return sorted_turns.mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))


class _AuditAccumulator:
    """Accumulates the counts and checksums for one conversation."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._loss = hashlib.sha256()
        self._loss_chars = self._chars = self._faults = 0

    def of(self, turns: Iterable[dict]) -> tuple:
        count, turns_hash = 0, hashlib.sha256()
        for count, (role, text) in enumerate(
            parse_turns(self._texts(turns), self._template), 1
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
        loss_stats = self._loss_chars, self._loss.hexdigest()
        return count, turns_hash.hexdigest(), *loss_stats, self._chars, self._faults

    def _texts(self, turns: Iterable[dict]) -> Iterator[str]:
        for turn in turns:
            if turn["faults"]:
                self._faults = turn["faults"]
                continue
            loss_text = "".join(
                unescape_text(seg["text"]) for seg in turn["segments"] if seg["loss"]
            )
            rendered = "".join(seg["text"] for seg in turn["segments"])
            self._loss.update(loss_text.encode())
            self._loss_chars += len(loss_text)
            self._chars += len(rendered)
            yield rendered
