"""Tests that near-duplicate clusters match a brute-force comparison of all text pairs."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sheafline.llm import jobs
from sheafline.llm.frames import materialize
from sheafline.llm.near_dedup.classes import (
    with_duplicate_counts,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from sheafline.llm.near_dedup.options import NearDedupOptions
from sheafline.llm.near_dedup.sampling import WeightedSampler
from sheafline.llm.near_dedup.weights import compute_tfidf_vectors
from tests import brute_force
from tests.llm.support import make_documents_df, generate_text, read_sample_rows


def brute_force_duplicate_clusters(rows: list[tuple[int, str]]) -> dict[int, int]:
    shingle_counts = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))
        )
    doc_freqs = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(len(rows) / freq, len(rows))
        for shingle, freq in doc_freqs.items()
    }
    total_weights = {
        doc_id: sum(idf[s] * tf for s, tf in counts.items())
        for doc_id, counts in shingle_counts.items()
    }
    edges = []
    for (a, counts_a), (b, counts_b) in itertools.combinations(
        shingle_counts.items(), 2
    ):
        overlap = sum(
            idf[s] * min(counts_a[s], counts_b[s])
            for s in counts_a.keys() & counts_b.keys()
        )
        if overlap >= 0.8 * (total_weights[a] + total_weights[b] - overlap):
            edges.append((a, b))
    cluster_ids = {
        node: min(component)
        for component in brute_force.components(edges)
        for node in component
    }
    return {doc_id: cluster_ids.get(doc_id, doc_id) for doc_id in shingle_counts}


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = f"changed{seed}"
    return " ".join(words)


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    features = np.tile(rng.integers(2**63, size=300, dtype=np.uint64), 2)
    weights_a = rng.lognormal(size=300)
    weights_b = weights_a * rng.lognormal(sigma=0.6, size=300)
    weighted_sets = features, np.append(weights_a, weights_b), np.array([0, 300, 600])
    samples = WeightedSampler(4_000).sample(*weighted_sets)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.025)
    for reach in (0.0, 1e30):
        assert (
            WeightedSampler(4_000).sample(*weighted_sets, reach=reach) == samples
        ).all()


@pytest.mark.parametrize(
    "options",
    [NearDedupOptions(), NearDedupOptions(block_bytes=20_000, tile_shingles=9_000)],
)
def test_clusters_direct_transitive_and_near_threshold_duplicates(spark, options):
    texts = [
        replace_random_words(generate_text(1, 150), 1 + seed % 5, seed)
        for seed in range(70)
    ]
    texts += [
        replace_random_words(generate_text(2, 150), 2, seed) for seed in range(70)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, seed: replace_random_words(text, 2, seed),
        initial=generate_text(3, 150),
    )
    texts += [
        f"{generate_text(4, 100)} {generate_text(seed, seed - 100)}"
        for seed in range(101, 130)
    ]
    texts += [generate_text(5, 40)] * 80 + [
        " ".join([generate_text(6, 6)] * n) for n in (1, 2, 10, 11, 30)
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_duplicate_clusters(rows)
    assert 20 < len(set(expected.values())) < 150
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows).repartition(3), options
    )
    assert dict(clusters_df.collect()) == expected


def count_copies_in_skewed_corpus(spark, max_bytes: int):
    text_expr = "if(id % 3 = 1, 'copied text', string(id div 6)) AS text"
    texts_df = materialize(
        spark.range(0, 900, 1, 3).selectExpr("nullif(id, 1) AS doc_id", text_expr)
    )
    texts_df = texts_df.selectExpr(
        "*", "unhex(md5(text)) AS digest", "length(text) AS bytes"
    )
    return with_duplicate_counts(
        texts_df.drop("bytes"), texts_df.drop("text"), max_bytes
    )


@pytest.mark.parametrize("max_bytes", [100, 1_000_000])
def test_both_tfidf_passes_share_one_shuffle(spark, max_bytes, capsys):
    vectors_df = compute_tfidf_vectors(
        count_copies_in_skewed_corpus(spark, max_bytes),
        600_000,
        899,
        NearDedupOptions(),
    )
    assert len(vectors_df.collect()) == 151
    vectors_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("_merge_batches") == 1


def test_heavily_duplicated_text_is_shuffled_once_and_keeps_its_count(spark):
    rows = count_copies_in_skewed_corpus(spark, max_bytes=100).collect()
    assert [row.doc_id for row in rows if row.text == "copied text"] == [4]
    assert [(row.doc_id, row.copies) for row in rows if row.text is None] == [(4, 299)]
    assert sum(row.copies for row in rows) == 899


def test_job_matches_brute_force(spark, tiny_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(tiny_tables, "documents")
    ]
    assert dict(
        jobs.near_duplicates(spark, tiny_tables).collect()
    ) == brute_force_duplicate_clusters(rows)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(7, 120_000)
    expected_clusters = {
        1: [(1, None), (2, "")],
        3: [(3, "!!!")],
        4: [(4, "Two words"), (4, "Two words"), (5, "two, WORDS!")],
        6: [(6, long_text), (7, replace_random_words(long_text, 500, 1))],
        8: [(8, long_text[:200_000])],
        None: [(None, "Two words")] * 2,
    }
    docs_df = make_documents_df(spark, itertools.chain(*expected_clusters.values()))
    assert Counter(map(tuple, cluster_near_duplicates(docs_df).collect())) == Counter(
        (doc_id, cluster_id)
        for cluster_id, rows in expected_clusters.items()
        for doc_id, _ in rows
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [*expected_clusters, None]
    )


@pytest.mark.parametrize("rows", [[], [(1, "?")]])
def test_handles_empty_input_and_text_without_words(spark, rows):
    assert cluster_near_duplicates(make_documents_df(spark, rows)).collect() == [
        (1, 1)
    ] * len(rows)
