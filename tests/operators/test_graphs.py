"""Test connected components and shortest paths against reference implementations."""

import itertools
import math

import numpy as np
import pytest

from sheafline.operators import bounded
from sheafline.operators.bounded import create_local_dataframe
from sheafline.operators.graphs import paths
from sheafline.operators.graphs.components import connected_components
from sheafline.operators.graphs.paths import shortest_paths
from tests import brute_force


def test_connected_components_of_shuffled_chain_star_and_pairs(spark, tiny_tasks):
    rng = np.random.default_rng(3)
    edges = list(itertools.pairwise(rng.permutation(200).tolist()))
    edges += [(1_000, spoke) for spoke in range(1_001, 1_150)]
    edges += [(-node, -node - 1) for node in range(2, 40, 2)] * 2
    result = connected_components(
        create_local_dataframe(spark, rng.permutation(edges), "a bigint, b bigint")
    )
    groups = result.table.toPandas().groupby("component")["node"].apply(frozenset)
    assert set(groups) == brute_force.components(edges)
    assert all(component in members for component, members in groups.items())


def assert_shortest_paths(spark, edges, pairs):
    result = shortest_paths(
        create_local_dataframe(
            spark, edges, "source bigint, target bigint, weight double"
        ),
        create_local_dataframe(spark, pairs, "start bigint, goal bigint"),
    ).collect()
    valid_edges = [
        edge for edge in edges if edge[2] is not None and 0 <= edge[2] < math.inf
    ]
    weights = {(a, b): weight for a, b, weight in sorted(valid_edges, reverse=True)}
    costs = {
        goal: brute_force.shortest_path_costs(goal, valid_edges) for _, goal in pairs
    }
    assert sorted(row[:2] for row in result) == sorted(
        {(s, g) for s, g in pairs if s in costs[g]}
    )
    for start, goal, cost, path in result:
        assert (path[0], path[-1], len(set(path))) == (start, goal, len(path))
        assert (
            cost
            == costs[goal][start]
            == sum(weights[edge] for edge in itertools.pairwise(path))
        )


@pytest.mark.parametrize(
    ("starts", "goals"), [(range(75), [0, 1]), ([5], range(75)), (range(20), range(20))]
)
def test_paths_with_ties_zero_cost_cycles_and_invalid_edges(
    spark, tiny_tasks, starts, goals
):
    rng = np.random.default_rng(4)
    weights = [0.0, 0.0, 0.25, 1.0, 2.5, 7.0, -1.0, None, math.nan, math.inf]
    edges = [
        (*rng.integers(0, 70, 2).tolist(), weights[rng.integers(10)])
        for _ in range(260)
    ]
    assert_shortest_paths(
        spark, edges + edges[:20], list(itertools.product(starts, goals)) * 2
    )


def test_prefers_long_cheap_path_to_expensive_direct_edge(spark):
    chain = [(node, node + 1, 0.25) for node in range(300)]
    assert_shortest_paths(
        spark, [*chain, (0, 300, 76.0)], [(0, 300), (300, 300), (301, 300)]
    )


def test_graph_without_edges_has_only_zero_length_paths(spark):
    assert_shortest_paths(spark, [], [(1, 1), (1, 2)])


def test_many_start_goal_pairs_with_shuffled_ids(spark):
    rng = np.random.default_rng(5)
    ids = (rng.permutation(1_000) * 7_919 - 10**6).tolist()
    cliques = [ids[offset : offset + 5] for offset in range(0, 1_000, 5)]
    node_pairs = [
        pair for nodes in cliques for pair in itertools.permutations(nodes, 2)
    ]
    edges = [(*pair, rng.integers(9) / 4) for pair in node_pairs]
    assert_shortest_paths(spark, edges, list(zip(ids, np.roll(ids, 1).tolist())))


def test_search_does_not_read_unvisited_blocks(spark, monkeypatch):
    read_ids, original = set(), paths._of_blocks
    monkeypatch.setattr(bounded, "TASK_ROWS", 100)
    monkeypatch.setattr(
        paths, "_of_blocks", lambda *args: read_ids.update(args[1]) or original(*args)
    )
    assert_shortest_paths(
        spark, [(node, node + 1, 1.0) for node in range(1_000)], [(0, 150)]
    )
    assert read_ids == {0, 1}
