"""Test connected components and one-to-one assignment against sequential implementations."""

from __future__ import annotations

import random

import pytest

from tests.support import to_multiset, create_df
from tunetie.operators import assignment
from tunetie.operators.assignment import assign_one_to_one
from tunetie.operators.components import connected_components, with_components


def reference_components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_greedy_matching(edges):
    matching = []
    for edge in sorted(edges):
        if all(edge[1] != other[1] and edge[2] != other[2] for other in matching):
            matching.append(edge)
    return matching


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chain_star_and_sparse_graphs(spark, edges_per_task):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1300)]
    sparse = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain, *star, *sparse, (5, 6), (9000, 9000)]
    actual = connected_components(
        create_df(spark, [*edges, (1, None)], "a int, b int"), edges_per_task
    )

    nodes_by_component = {}
    for node, component in actual.collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_isolated_node_is_its_own_component(spark):
    nodes = create_df(spark, [("a",), ("é",), ("z",)], "name string")
    edges = create_df(spark, [("a", "é")], "x string, y string")
    component_by_node = dict(with_components(nodes, "name", edges).collect())
    assert (
        component_by_node["a"]
        == component_by_node["é"]
        != component_by_node["z"]
        == "z"
    )


@pytest.mark.parametrize("links_per_task", [120, 10_000])
def test_assignment_equals_sequential_greedy_matching(spark, links_per_task):
    rng = random.Random(2)
    chain = {(n // 2, (n + 1) // 2): 0 for n in range(200)}
    dense = {(a, b): 1 for a in range(300, 308) for b in range(300, 308)}
    sparse = {
        (rng.randrange(500, 560), rng.randrange(500, 560)): rng.randrange(3)
        for _ in range(90)
    }
    edges = [(cost, a, f"{b:03}") for (a, b), cost in (chain | dense | sparse).items()]
    matching = assign_one_to_one(
        create_df(spark, edges, "cost int, a int, b string"),
        ("a", "b"),
        ["cost"],
        links_per_task,
    )
    assert to_multiset(matching.select("cost", "a", "b")) == to_multiset(
        reference_greedy_matching(edges)
    )


@pytest.mark.parametrize(("shuffled", "most_labellings"), [(True, 0), (False, 1)])
def test_giant_component_is_labelled_at_most_once(
    spark, monkeypatch, shuffled, most_labellings
):
    calls = []

    def with_components_spy(*args):
        calls.append(args)
        return with_components(*args)

    monkeypatch.setattr(assignment, "with_components", with_components_spy)
    costs = random.Random(3).sample(range(1000), 1000) if shuffled else range(1000)
    chain = [(cost, n // 2, (n + 1) // 2) for n, cost in enumerate(costs)]
    matching = assign_one_to_one(
        create_df(spark, chain, "cost int, a int, b int"), ("a", "b"), ["cost"], 50
    )
    assert to_multiset(matching.select("cost", "a", "b")) == to_multiset(
        reference_greedy_matching(chain)
    )
    assert len(calls) <= most_labellings
