"""Tests for graph algorithms on worst-case topologies."""

import random
from itertools import islice, pairwise
from unittest import mock

import pytest

from hearsay.operators import betweenness, graph
from hearsay.operators.betweenness import estimate_betweenness
from hearsay.runtime import session_settings
from tests.support import brute_force
from tests.support.tables import assert_rows_equal, frame, collect_tuples


def make_bidirectional_edges_df(spark, edges):
    adjacency = brute_force.build_adjacency(edges)
    return frame(
        spark,
        "node int, target int",
        [(node, neighbour) for node in adjacency for neighbour in adjacency[node]],
    )


def assert_cheapest_paths(spark, weighted_edges):
    sources_df = frame(spark, "node int", [(0,)])
    paths_df = graph.shortest_paths(
        frame(spark, "node int, target int, cost bigint", weighted_edges), sources_df
    )
    assert_rows_equal(
        paths_df,
        [
            (node, *best)
            for node, best in brute_force.dijkstra(weighted_edges, 0).items()
        ],
    )


@pytest.fixture
def passes():
    """Yield a list that records one call per checkpoint of the graph state."""
    with mock.patch.object(
        graph, "checkpoint_measuring", wraps=graph.checkpoint_measuring
    ) as spy:
        yield spy.call_args_list


def test_connected_components_converges_quickly_on_long_chain(spark, passes):
    edges = [(node, node + 1) for node in range(2_000)] + [(5_000, 5_001)]

    components_df = graph.connected_components(
        graph.Graph(make_bidirectional_edges_df(spark, edges))
    )

    assert_rows_equal(
        components_df.groupBy("component", "component_nodes").count(),
        [(0, 2_001, 2_001), (5_000, 2, 2)],
    )
    assert 1 < len(passes) <= 6


def test_shortest_paths_through_hub_with_auto_broadcast_disabled(spark):
    rng = random.Random(2)
    costs = {(0, spoke): rng.randrange(20) for spoke in range(1, 200)}
    costs |= {
        (rng.randrange(250), rng.randrange(250)): rng.randrange(3) for _ in range(400)
    }
    weighted_edges = [(*edge, cost) for edge, cost in costs.items()]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_cheapest_paths(spark, weighted_edges)


def test_shortest_paths_converges_quickly_on_long_chains(spark, passes):
    rng = random.Random(3)
    cycle = [(node, (node + 1) % 600) for node in range(600)]
    directed_tail = [(300, 1_000), *((node, node + 1) for node in range(1_000, 1_400))]
    edges = cycle + [(dst, src) for src, dst in cycle] + directed_tail
    assert_cheapest_paths(spark, [(*edge, rng.randrange(3)) for edge in edges])
    assert len(passes) < 20


def test_betweenness_samples_more_sources_to_meet_tolerance(spark):
    """A hub's estimate depends entirely on how many sampled sources are in its own star component."""
    edges = [(0, spoke) for spoke in range(1, 1_500)] + [
        (2_000, spoke) for spoke in range(2_001, 2_500)
    ]
    num_pairs = 1_999 * 1_998
    expected = {0: 1_499 * 1_498 / num_pairs, 2_000: 499 * 498 / num_pairs}

    estimates = collect_tuples(
        estimate_betweenness(
            make_bidirectional_edges_df(spark, edges), tolerance=0.1, first_sources=16
        )
    )

    assert len(estimates) == 2_000
    assert {node: score for node, _, score in estimates if score} == pytest.approx(
        expected, abs=0.1
    )


def test_betweenness_needs_few_iterations_on_long_tail(spark):
    edges = [(0, spoke) for spoke in range(1, 300)] + [
        (node, node + 1) for node in range(299, 2_299)
    ]
    num_pairs = 2_299 * 2_298
    expected = {
        node: 2 * node * (2_299 - node) / num_pairs for node in range(299, 2_299)
    }
    expected[0] = (num_pairs - 2_001 * 2_000) / num_pairs

    with mock.patch.object(
        betweenness, "checkpoint_measuring", wraps=graph.checkpoint_measuring
    ) as checkpoint_spy:
        estimates = collect_tuples(
            estimate_betweenness(make_bidirectional_edges_df(spark, edges))
        )

    assert {node: score for node, _, score in estimates if score} == pytest.approx(
        expected, abs=0.05
    )
    assert checkpoint_spy.call_count <= 20


def test_betweenness_is_exact_on_chains_loops_cycles_and_ties(spark):
    rng = random.Random(6)
    edges = []
    unused_ids = iter(range(100, 1_000))
    chains = [
        (rng.randrange(14), rng.randrange(14), rng.choice([0, 0, 1, 2, 3, 9]))
        for _ in range(30)
    ]
    for start, end, num_inner in [
        *chains,
        (0, 0, 4),
        (0, 20, 6),
        (30, 30, 5),
        (31, 31, 6),
        (40, 41, 5),
        (50, 51, 0),
    ]:
        edges += pairwise([start, *islice(unused_ids, num_inner), end])
    expected = brute_force.exact_betweenness(brute_force.build_adjacency(edges))
    assert_rows_equal(
        estimate_betweenness(make_bidirectional_edges_df(spark, edges)).drop(
            "neighbours"
        ),
        expected.items(),
    )


def test_betweenness_is_exact_when_paths_cross_many_blocks(spark):
    rng = random.Random(8)
    edges = [(0, spoke) for spoke in range(1, 40)]
    unused_ids = iter(range(100, 1_000))
    for _ in range(90):
        inner_nodes = islice(unused_ids, rng.choice([0, 0, 0, 1, 2, 5]))
        edges += pairwise([rng.randrange(60), *inner_nodes, rng.randrange(60)])
    expected = brute_force.exact_betweenness(brute_force.build_adjacency(edges))
    with mock.patch.object(betweenness, "LINKS_PER_BLOCK", 16):
        assert_rows_equal(
            estimate_betweenness(make_bidirectional_edges_df(spark, edges)).drop(
                "neighbours"
            ),
            expected.items(),
        )


def test_betweenness_is_exact_on_cycle_graph(spark):
    edges = [(node, (node + 1) % 7) for node in range(7)]
    expected = brute_force.exact_betweenness(brute_force.build_adjacency(edges))
    assert_rows_equal(
        estimate_betweenness(make_bidirectional_edges_df(spark, edges)).drop(
            "neighbours"
        ),
        expected.items(),
    )


def test_betweenness_checkpoint_size_is_bounded_by_edge_count(spark):
    rng, num_nodes = random.Random(7), 300
    edges_df = make_bidirectional_edges_df(
        spark,
        [
            (node, rng.randrange(num_nodes))
            for node in range(num_nodes)
            for _ in range(3)
        ],
    )
    row_counts = []

    def checkpoint_and_count(*args, **kwargs):
        checkpointed_df, metrics = graph.checkpoint_measuring(*args, **kwargs)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df, metrics

    with mock.patch.object(betweenness, "checkpoint_measuring", checkpoint_and_count):
        assert len(collect_tuples(estimate_betweenness(edges_df))) == num_nodes
    assert max(row_counts) <= edges_df.count()
