"""Tests that line deduplication keeps each line in its first document, regardless of batching."""

from collections import Counter

import pytest

from sheafline.llm import jobs
from sheafline.llm.line_dedup import (
    BUCKET_LINES,
    LineIndex,
    choose_bucket_count,
    drop_duplicate_lines,
)
from tests.llm.support import assert_matches_duckdb, make_documents_df


def collect_dedup_results(deduped_df) -> Counter:
    return Counter(
        map(tuple, deduped_df.select("row.doc_id", "kept_text", "n_dropped").collect())
    )


def test_job_matches_duckdb(spark, small_tables):
    assert_matches_duckdb(spark, jobs.deduplicated_lines, small_tables)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"numbered line {number}" for number in range(30_000))
    rows = [
        (-5, "A shared line\nshort one\na shared line\nÉcole du soir"),
        (-5, "a shared line"),
        (
            2,
            "\t a SHARED line\r\nshort one\nécole du soir\n\xa0a shared line\nÉCOLE du soir\n",
        ),
        *[(3, "a shared line")] * 2,
        (None, "a shared line"),
        (4, None),
        (5, ""),
        (6, long_text),
        (2**63 - 1, long_text + "\nits own last line"),
    ]
    deduped_df = drop_duplicate_lines(make_documents_df(spark, rows))
    expected = [(*row, 0) for row in rows if row[0] in (-5, None, 5, 6)] + [
        (2, "short one\nécole du soir\n\xa0a shared line\n", 2),
        *[(3, "", 1)] * 2,
        (4, "", 0),
        (2**63 - 1, "its own last line", 30_000),
    ]
    assert collect_dedup_results(deduped_df) == Counter(expected)
    assert deduped_df.filter("row.doc_id = 4").select(
        "row.hash", "n_lines"
    ).first() == ("extra", 1)


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(make_documents_df(spark, [])).isEmpty()


def test_bucket_count_scales_with_corpus_size(spark):
    assert [
        choose_bucket_count(spark, n * BUCKET_LINES) for n in (0, 500, 10**9)
    ] == [8, 500, 100_000]


def test_index_supports_tiered_compaction_reopening_and_replay(spark, tmp_path, capsys):
    def ingest_batch(batch_id: int) -> Counter:
        text = "\n".join(f"line of batch {number}" for number in range(batch_id + 1))
        index = LineIndex(spark, str(tmp_path), fanout=2, buckets=2 + batch_id)
        return collect_dedup_results(
            index.add_batch(
                make_documents_df(spark, [(100 - batch_id, text)]), batch_id
            )
        )

    # Simulate an interrupted write: a run directory with no success marker.
    (tmp_path / "run_0_9_2_7_stopped").mkdir()
    for batch_id in (0, 1, 2, 3, 4, 1):
        assert ingest_batch(batch_id) == {
            (100 - batch_id, f"line of batch {batch_id}", batch_id): 1
        }
    index = LineIndex(spark, str(tmp_path))
    assert [run[:4] for run in index.runs()] == [(0, 3, 2, 2), (4, 4, 0, 2)]
    with pytest.raises(ValueError, match="next batch is number 5"):
        ingest_batch(7)

    hashes_df = spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS hash")
    index.unseen(hashes_df.repartition(2, "hash"), index.runs()).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
