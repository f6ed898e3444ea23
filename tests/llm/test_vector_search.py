"""Sharded KD-tree search returns exactly the same ranking as brute-force search."""

import math

import numpy as np
import pytest

from sheafline.llm import jobs
from sheafline.llm.vector_search.kd_tree import LOWEST, KdTree, TopKResults
from sheafline.llm.vector_search.search import quantize, top_inner_products
from sheafline.operators.bounded import create_local_dataframe
from tests.llm.support import assert_matches_duckdb, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        other_candidates = (row for row in candidates if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in other_candidates
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_job_matches_reference_sql(spark, small_tables):
    assert_matches_duckdb(spark, jobs.nearest_embeddings, small_tables)


@pytest.mark.parametrize("shard_values", [90, 1_000_000])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, shard_values):
    points = (
        np.random.default_rng(1).integers(-3, 4, (200, 3)).tolist() + [[3, 3, 3]] * 100
    )
    points += [[], [5], [2**31 + 1, 0, 1], [2**31 - 1, 1, 3]]
    rows = list(enumerate(points, -20)) + [(230, [3, 3, 3])]
    queries = rows[:300:7] + rows[300:304]
    invalid_rows = [(None, [9, 9, 9]), (999, None)]
    result_df = top_inner_products(
        make_vectors_df(spark, queries * 2 + invalid_rows),
        make_vectors_df(spark, rows + invalid_rows),
        6,
        shard_values,
        4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, rows, 6
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [-2])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(top_inner_products(vectors_df, vectors_df, 10).collect()) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert top_inner_products(vectors_df, empty_df, 10).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 10).isEmpty()


def test_quantize_scales_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [1.0, None], [math.nan], [-math.inf], None, []]
    embeddings_df = create_local_dataframe(spark, zip(rows), "embedding array<float>")
    actual = [
        row[0] for row in embeddings_df.select(quantize("embedding", 1_024)).collect()
    ]
    assert actual == [[512, -1], None, None, None, None, []]


def test_bounding_boxes_and_initial_threshold_prune_most_candidates():
    points = np.random.default_rng(2).integers(-1_000, 1_000, (20_000, 3))
    tree = KdTree(np.arange(20_000), points, 32)
    scored_counts = []
    for min_score in (LOWEST, 10**7):
        top_k = TopKResults(5, np.full(50, min_score), np.full(50, ~LOWEST))
        tree.search(np.arange(50), points[:50], top_k)
        scored_counts.append(top_k.rows_scored)
    assert scored_counts[0] < 0.1 * 50 * 20_000 and scored_counts[1] == 0
