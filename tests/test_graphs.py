"""Tests comparing the graph algorithms with reference solutions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from shoptrail.graphs.absorption import compute_absorption_probability
from shoptrail.graphs.communities import find_communities
from shoptrail.graphs.components import find_connected_components
from shoptrail.graphs.pagerank import pagerank
from shoptrail.graphs.propagation import Propagator
from shoptrail.plans import discovery
from shoptrail.plans.inputs_sql import WITH_ACTIONS
from tests.support import assert_rows, run_sql, to_tuples

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def read_hops(data_dir):
    return to_tuples(run_sql(data_dir, f"{WITH_ACTIONS} FROM hops"))


def solve_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(coefficients, teleport)))


def modularity(edges, community_by_node):
    total_volume = 2 * sum(weight for *_, weight in edges)
    volumes, internal_weight = Counter(), 0
    for source, target, weight in edges:
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
        internal_weight += (
            2 * weight * (community_by_node[source] == community_by_node[target])
        )
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(1_000, 2_000), 300)
    memberships = [
        (member, f"link {a}") for a, b in pairwise(chain) for member in (a, b)
    ]
    memberships += [(member, "hub") for member in range(-5, 200)] * 2 + [
        (5_000, "alone")
    ]
    memberships_df = spark.createDataFrame(memberships, "member bigint, place string")
    assert_rows(
        find_connected_components(memberships_df, "member", ["place"]),
        [(member, min(chain), 300) for member in chain]
        + [(member, -5, 205) for member in range(-5, 200)],
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [(node, node + 1, 1) for node in range(60)], id="chain with a dead end"
        ),
        pytest.param(
            [(0, leaf, leaf) for leaf in range(1, 40)]
            + [(leaf, 0, 1) for leaf in range(1, 40)],
            id="star that oscillates",
        ),
        pytest.param(
            [(leaf, 0, 1) for leaf in range(100, 900)]
            + [(node, (node + 1) % 45, 1) for node in range(45)],
            id="crowd that feeds a long cycle",
        ),
    ],
)
def test_pagerank_converges_on_slow_mixing_graphs_with_sharded_hubs(spark, edges):
    scores_df = pagerank(spark.createDataFrame(edges, EDGE_SCHEMA), edges_per_shard=8)
    assert dict(to_tuples(scores_df)) == pytest.approx(solve_pagerank(edges), rel=1e-3)


@pytest.mark.parametrize("shop", ["hostile_shop", "sample_shop"])
def test_product_pagerank_matches_exact_solution(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    scores = dict(to_tuples(discovery.product_pagerank(spark, data_dir)))
    assert scores == pytest.approx(solve_pagerank(read_hops(data_dir)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("crowd", [0, 600])
def test_absorption_probability_handles_loops_dead_ends_and_distant_states(
    spark, crowd
):
    transitions = [(1, 1, 0.5), (1, 7, 0.25), (1, None, 0.25), (7, 2, 1.0)]
    transitions += [(2, 2, 0.5), (2, None, 0.5)]
    expected = {1: 0.5, 7: 1.0, 2: 0.0}
    for distance, (next_state, state) in enumerate(
        pairwise([1, *range(100, 120)]), start=1
    ):
        transitions += [(state, next_state, 0.1), (state, None, 0.9)]
        expected[state] = 0.5 * 0.1**distance
    for state in range(1_000, 1_000 + crowd):
        transitions += [(state, 1, 0.4), (state, None, 0.6)]
        expected[state] = 0.2
    transitions_df = spark.createDataFrame(
        transitions, "state bigint, next_state bigint, chance double"
    )
    actual = dict(to_tuples(compute_absorption_probability(transitions_df, 7)))
    assert actual == pytest.approx(expected, rel=1e-4, abs=0)


def test_absorption_probability_converges_in_few_iterations_for_long_walks(
    spark, monkeypatch
):
    def advance_with_step_limit(graph, vector, updates, steps):
        step_counts.append(steps)
        assert sum(step_counts) <= 32
        return original_advance(graph, vector, updates, steps)

    step_counts = []
    original_advance = Propagator.advance
    monkeypatch.setattr(Propagator, "advance", advance_with_step_limit)
    probs = np.random.default_rng(0).random((12, 12))
    probs[:, 0] /= 1000
    probs *= 0.999 / probs.sum(axis=1, keepdims=True)
    transitions = [(*pair, float(prob)) for pair, prob in np.ndenumerate(probs)]
    exits = [(state, None, 0.001) for state in range(12)]
    transitions_df = spark.createDataFrame(
        transitions + exits, "state bigint, next_state bigint, chance double"
    )
    exact_probs = np.linalg.solve(np.eye(11) - probs[1:, 1:], probs[1:, 0])
    actual = dict(to_tuples(compute_absorption_probability(transitions_df, 0)))
    assert actual == pytest.approx(dict(enumerate([1, *exact_probs])), rel=1e-6, abs=0)


@pytest.mark.parametrize("goal", [7, 555])
def test_page_goal_probability_matches_fixed_point_iteration(spark, hostile_shop, goal):
    query = f"{WITH_ACTIONS} SELECT page_id, next_page_id FROM trails"
    transitions = to_tuples(run_sql(hostile_shop, query))
    page_counts = Counter(page for page, _ in transitions)
    expected = dict.fromkeys(page_counts, 0.0)
    for _ in range(500):
        previous = expected
        expected = dict.fromkeys(page_counts, 0.0)
        for (page, next_page), count in Counter(transitions).items():
            expected[page] += previous.get(next_page, 0) * count / page_counts[page]
        expected |= {goal: 1.0} if goal in page_counts else {}
    actual = dict(to_tuples(discovery.page_goal_probability(spark, hostile_shop, goal)))
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_community_detection_separates_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 2**40)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(5, 10, 1), (15, 20, 1), (100, 101, 1)]
    assert_rows(
        find_communities(spark.createDataFrame(edges, EDGE_SCHEMA)),
        [(node, clique[0], 6) for clique in cliques for node in clique]
        + [(100, 100, 2), (101, 100, 2)],
    )


def test_product_communities_have_high_modularity(spark, sample_shop):
    rows = to_tuples(discovery.product_communities(spark, sample_shop))
    edges = read_hops(sample_shop)
    assert sorted(row[0] for row in rows) == sorted(
        {node for edge in edges for node in edge[:2]}
    )
    members = defaultdict(list)
    for product, community, size in rows:
        members[community, size].append(product)
    assert all((min(group), len(group)) == label for label, group in members.items())
    assert (
        modularity(edges, {product: community for product, community, _ in rows}) >= 0.6
    )
