"""Tests comparing graph algorithms with brute-force reference implementations."""

import math
import random
from itertools import pairwise, permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import pmod

from tests.building import make_df, values
from tests.comparing import run_named_statement
from tidegate.operators import graphs, joins
from tidegate.plans.network import gate_closure_detours, port_importance_rank


def stationary_distribution(
    nodes: list[int], edges: list[tuple], damping: float = 0.85
) -> dict[int, float]:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0]))


def all_pairs_shortest_times(
    edge_hours: dict[tuple, float], nodes: set[str]
) -> dict[tuple, float]:
    shortest = {
        pair: edge_hours.get(pair, math.inf) for pair in product(nodes, repeat=2)
    }
    for via, start, end in product(nodes, repeat=3):
        shortest[start, end] = min(
            shortest[start, end], shortest[start, via] + shortest[via, end]
        )
    return {
        pair: shortest[pair]
        for pair in permutations(nodes, 2)
        if shortest[pair] < math.inf
    }


def test_connected_components_merges_long_chains_across_blocks(spark):
    nodes = random.Random(2).sample(range(-500, 500), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges_df = make_df(
        spark,
        "node long, other long",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    actual = graphs.connected_components(edges_df, block=[pmod("node", 5)])
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert values(actual, "node", "component") == sorted(expected)


def test_port_scores_match_stationary_distribution(spark, tables):
    ports = run_named_statement(tables, "port_calls", "SELECT port_id FROM ports")[
        "port_id"
    ].to_pylist()
    flows = (
        run_named_statement(tables, "port_to_port_flows")
        .select(["from_port_id", "to_port_id", "voyages"])
        .to_pylist()
    )
    expected = stationary_distribution(ports, [tuple(flow.values()) for flow in flows])
    assert dict(port_importance_rank(spark, tables).collect()) == pytest.approx(
        expected, abs=1e-11
    )


def test_page_rank_handles_graph_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (3, 0, 2)]
    edges_df = make_df(spark, "source long, target long, weight long", edges)
    ranks = graphs.page_rank(
        spark.range(5).toDF("node"), edges_df, damping=0.3, tolerance=1e-6
    )
    assert dict(ranks.collect()) == pytest.approx(
        stationary_distribution(list(range(5)), edges, damping=0.3), abs=1e-6
    )


def test_page_rank_converges_on_directed_chain_ending_in_cycle(spark):
    edges = [*((node, node + 1, 1) for node in range(24)), (24, 20, 5), (24, 24, 1)]
    edges_df = make_df(spark, "source long, target long, weight long", edges)
    ranks = graphs.page_rank(spark.range(26).toDF("node"), edges_df)
    assert dict(ranks.collect()) == pytest.approx(
        stationary_distribution(list(range(26)), edges), abs=1e-12
    )


def test_detours_match_shortest_paths_without_closed_gate(spark, tables):
    edges = run_named_statement(tables, "gate_to_gate_flows").to_pylist()
    edge_hours = {
        (edge["from_gate"], edge["to_gate"]): edge["median_hours"] for edge in edges
    }
    gates = {gate for edge in edge_hours for gate in edge}
    baseline, expected = all_pairs_shortest_times(edge_hours, gates), {}
    for closed in gates:
        detours = all_pairs_shortest_times(edge_hours, gates - {closed})
        expected |= {
            (closed, *pair): (baseline[pair], detours.get(pair))
            for pair in baseline
            if closed not in pair
        }
    actual = {
        tuple(row[:3]): tuple(row[3:])
        for row in gate_closure_detours(spark, tables).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(actual[key] == pytest.approx(times) for key, times in expected.items())
