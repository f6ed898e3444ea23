"""Packing preserves every token, respects sequence capacity, and is as efficient as best-fit decreasing."""

import bisect
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheafline.llm import jobs
from sheafline.llm.packing import tokens
from sheafline.llm.packing.best_fit import pack_best_fit
from sheafline.llm.packing.pieces import pack_sequences, tokenize_into_pieces
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], "<u4").tobytes()


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(placements, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * best_fit_decreasing(
        [row.length for row in placements], capacity
    )


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return tokens.SerializableTokenizer(tokenizer_json), Tokenizer.from_str(
        tokenizer_json
    )


EDGE_CASE_FRAGMENTS = [
    *"aZéÉßİΣǅ .,'!7\n\xa0\x1ć̌",
    "J",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join)
)
def test_token_ids_match_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    assert encoder.encode(text.encode()) == reference_token_ids(tokenizer, text)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 8)
    text = generate_text(1, 3_000, "".join(map(chr, range(33, 0x590))))
    assert encoders[0].encode(text.encode()) == reference_token_ids(encoders[1], text)


@pytest.mark.parametrize(("low", "high"), [(1, 100), (1, 3), (34, 34), (20, 45)])
def test_packs_varied_length_distributions(spark, low, high):
    lengths = np.random.default_rng(1).integers(low, high + 1, 1_500).tolist()
    pieces_df = with_conflicting_columns(
        create_local_dataframe(spark, zip(lengths), "length int")
    )
    placements = pack_best_fit(
        pieces_df.withColumnRenamed("hash", "offset"), 100
    ).collect()
    assert Counter(row.length for row in placements) == Counter(lengths)
    assert_well_packed(placements, 100)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_local_dataframe(
        spark, [(n, 1 + n * 7 % 10) for n in range(60)], "id int, length int"
    )
    assert sorted(pack_best_fit(pieces_df, 10).collect()) == sorted(
        pack_best_fit(pieces_df.repartition(5), 10).collect()
    )
    with pytest.raises(ValueError, match="between 1 and 9"):
        pack_best_fit(pieces_df, 9)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(1, 20_000)),
    ]
    rows += [(5, "same row")] * 2
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_tokenizer_path(), 64
    )
    actual = Counter(
        (doc_id, piece, bytes(sequence.ids[4 * offset : 4 * (offset + length)]))
        for sequence in pack_sequences(pieces_df, 64).collect()
        for offset, length, doc_id, piece in sequence.members
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer, text, 0)
        expected.update(
            (doc_id, start // 256, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    assert actual == expected
    assert jobs.packing_plan(make_documents_df(spark, [])).isEmpty()


def test_job_packs_each_piece_exactly_once(spark, small_tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in read_sample_rows(small_tables, "documents"):
        ids = reference_token_ids(tokenizer, doc["text"], 0)
        for piece, start in enumerate(range(0, len(ids), 8_192)):
            piece_bytes = ids[start : start + 8_192]
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start // 4,
                    len(piece_bytes) // 4,
                    zlib.crc32(piece_bytes),
                )
            )
    placements = jobs.packed_documents(spark, small_tables).collect()
    assert sorted(row[:5] for row in placements) == sorted(expected)
    assert_well_packed(placements, 2_048)
