"""Tests that the pigeonhole search returns the same matches as a full edit-distance computation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import edit_distance, jobs
from sheafline.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_benchmark_items,
)
from sheafline.llm.texts import CaseFolder
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import make_documents_df, generate_text, read_sample_rows


def reference_edit_distance(pattern: str, text: str) -> int:
    row = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    for row_index, pattern_char in enumerate(pattern, 1):
        substitution_costs = np.array(
            [pattern_char != text_char for text_char in text], int
        )
        row = np.append(
            row_index, np.minimum(row[1:] + 1, row[:-1] + substitution_costs)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "a" + text[pos]]) + text[pos + 1 :]
    return text


def make_items_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(st.text("ab🙂", min_size=1, max_size=90), st.text("ab🙂", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert edit_distance.within(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.25])
def test_search_has_no_false_negatives_or_positives(error_rate):
    rng, case_folder = random.Random(1), CaseFolder()
    items = [generate_text(seed, 5 + 6 * seed, "abc") for seed in range(6)]
    texts = []
    for seed, item in enumerate(items * 8):
        edited = apply_random_edits(
            item, int(len(item) * error_rate) + rng.randint(-1, 3), rng
        )
        texts.append(
            " ".join(
                f"{generate_text(seed, seed % 3)}{edited}{generate_text(seed, seed % 5)}".split()
            )
        )
    index = PieceIndex(range(6), case_folder.fold(pa.array(items)), error_rate, 1)
    actual = index.search(case_folder.fold(pa.array(texts)))
    for text, matches in zip(texts, actual):
        distances = enumerate(
            reference_edit_distance(item, f" {text} ") for item in items
        )
        assert sorted(matches) == [
            (n, d) for n, d in distances if d <= error_rate * len(items[n])
        ]
    assert any(actual) and not all(actual)


@pytest.mark.parametrize("block_chars", [250, 1_000_000])
def test_handles_edge_case_rows(spark, block_chars):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    items_df = make_items_df(
        spark, [(1, first), (1, first), (None, second), (3, None), (4, "yes")]
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "yes " + first[:80]),
        *[(3, first.upper().replace(" ", ",\n"))] * 2,
        (None, f"{generate_text(3, 150_000)} {second} {first[:50]}{first[52:]}"),
    ]
    actual = find_benchmark_items(
        make_documents_df(spark, rows), items_df, block_chars=block_chars
    ).collect()
    matches = {row.row.doc_id: row.matches for row in actual}
    assert len(actual) == 6
    assert matches == {0: [], 1: [], 2: [], 3: [(1, 0)], None: [(None, 0), (1, 2)]}


def test_multi_pass_search_persists_matches_without_text(spark):
    items = [generate_text(seed, 30) for seed in range(3)]
    docs_df = make_documents_df(
        spark, [*enumerate(items), (3, " ".join(items)), (4, generate_text(9, 30))]
    )
    result_df = find_benchmark_items(
        docs_df, make_items_df(spark, enumerate(items)), block_chars=100
    )
    matched_ids = {
        row.row.doc_id: [item_id for item_id, _ in row.matches]
        for row in result_df.collect()
    }
    assert matched_ids == {0: [0], 1: [1], 2: [2], 3: [0, 1, 2], 4: []}
    stored_df = spark.read.parquet(*result_df.inputFiles())
    assert (stored_df.columns, stored_df.count()) == (["digest", "earlier"], 4)


@pytest.mark.parametrize("block_chars", [100, 1_000_000])
def test_line_level_matching_is_opt_in(spark, block_chars):
    long_line = generate_text(1, 12)
    short_lines = [generate_text(seed, 3) for seed in range(2, 7)]
    # A synthetic benchmark question in a writing system without spaces between words.
    unspaced_line = "一列火车每小时行驶六十公里从甲地到乙地需要三小时"
    items = [
        (1, "\n".join([*short_lines, long_line])),
        (2, f"{unspaced_line}\n{generate_text(7, 20)}\n{generate_text(8, 3)}"),
    ]
    texts = [
        f"{generate_text(9, 5)} {long_line[:20]}{long_line[22:]}",
        "\n".join(short_lines[::2]),
        f"例如{unspaced_line}",
        "\n".join(short_lines[:2]),
        "\n".join(short_lines[::-1]),
        "\n".join([short_lines[0]] * 4),
        "\n".join([*short_lines[:2], generate_text(8, 3)]),
        " and ".join(short_lines),
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    items = make_items_df(spark, items)
    actual = find_benchmark_items(
        docs_df, items, block_chars=block_chars, by_line=True
    ).collect()
    matches = {row.row.doc_id: row.matches for row in actual if row.matches}
    assert matches == {0: [(1, 2)], 1: [(1, 0)], 2: [(2, 0)]}
    assert drop_contaminated(docs_df, items).count() == len(texts)


@pytest.mark.parametrize("block_chars", [20, 1_000_000])
def test_short_items_match_exactly_and_are_reported_separately(spark, block_chars):
    # The questions and texts are synthetic.
    items_df = make_items_df(
        spark, enumerate(["Who wrote Emma?", "DNA是什么？", "yes", "?!"])
    )
    texts = [
        "So WHO wrote\nEmma",
        "请问DNA是什么呢",
        "Yes, yes.",
        "eyes who wrote Emmanuel",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    with pytest.warns(UserWarning, match="one short word at most"):
        actual = find_benchmark_items(
            docs_df, items_df, block_chars=block_chars
        ).collect()
        clean_rows = drop_contaminated(docs_df, items_df, by_line=True).collect()
    short_matches = {row.row.doc_id: row.short_matches for row in actual}
    assert short_matches == {0: [(0, 3)], 1: [(1, 3)], 2: [(2, 1)], 3: [], 4: []}
    assert not any(row.matches for row in actual)
    assert sorted(row.doc_id for row in clean_rows) == [2, 3, 4]


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 9))])
    assert (
        drop_contaminated(docs_df, make_items_df(spark, [])).collect()
        == docs_df.collect()
    )
    assert drop_contaminated(
        make_documents_df(spark, []), make_items_df(spark, [(1, generate_text(1, 9))])
    ).isEmpty()


def test_job_flags_documents_containing_benchmark_items(spark, small_tables):
    def normalise_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalise_text, read_sample_rows(small_tables, "benchmark")))
    texts = {
        doc["doc_id"]: normalise_text(doc)
        for doc in read_sample_rows(small_tables, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = jobs.benchmark_overlaps(spark, small_tables).collect()
    assert exact_match_ids and exact_match_ids == {
        row.doc_id for row in actual if row.min_distance == 0
    }
    assert len(actual) == len(texts) and sum(
        row.contaminated for row in actual
    ) < 1.2 * len(exact_match_ids)
