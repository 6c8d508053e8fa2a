"""Tests comparing strongly connected components with a brute-force reachability implementation."""

import random
from itertools import pairwise

import pytest

from pressmark.operators.cycles import cycle_members, strongly_connected_components
from pressmark.plans.links.jobs import link_cycles
from tests.support import collect_tuples


def reference_strong_components(
    nodes: set[int], edges: set[tuple]
) -> dict[int, set[int]]:
    adjacency = {
        node: {target for source, target in edges if source == node} for node in nodes
    }

    def find_reachable(start: int) -> set[int]:
        seen, frontier = set(), {start}
        while frontier:
            seen |= frontier
            frontier = set().union(*map(adjacency.get, frontier)) - seen
        return seen

    reachable = {node: find_reachable(node) for node in nodes}
    return {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in nodes
    }


def random_edges(rng: random.Random, nodes: range, count: int) -> set[tuple]:
    return {tuple(rng.sample(nodes, 2)) for _ in range(count)}


def test_cycle_members_matches_reference():
    rng = random.Random(1)
    for _ in range(200):
        edges = random_edges(rng, range(15), rng.randint(0, 30))
        labels = {node: node for node in range(15)} | dict(cycle_members(edges))
        components = {
            node: {other for other in labels if labels[other] == labels[node]}
            for node in labels
        }
        assert components == reference_strong_components(set(labels), edges)
    assert len(dict(cycle_members(pairwise([*range(50_000), 0])))) == 49_999


@pytest.mark.parametrize("edges_per_task", [10**6, 30])
def test_components_match_reference_on_chains_rings_hubs_and_random_edges(
    spark, edges_per_task
):
    chain = set(pairwise(range(200)))
    ring = set(pairwise([*range(200, 400), 200]))
    hub = {(400, spoke) for spoke in range(401, 450)} | {
        (spoke, 400) for spoke in range(430, 470)
    }
    return_path = set(pairwise([401, *range(500, 600), 469]))
    exit_path = set(pairwise([402, *range(600, 650), 700]))
    edges = (
        chain
        | ring
        | hub
        | return_path
        | exit_path
        | random_edges(random.Random(2), range(700, 760), 85)
    )
    nodes = {node for edge in edges for node in edge} | {999}
    expected = []
    for node, component in sorted(reference_strong_components(nodes, edges).items()):
        membership = [
            (source in component, target in component) for source, target in edges
        ]
        expected.append(
            (
                node,
                min(component),
                len(component),
                membership.count((False, True)),
                membership.count((True, False)),
            )
        )
    edges_df = spark.createDataFrame([*edges, (5, 5)], "source int, target int")
    assert (
        collect_tuples(
            strongly_connected_components(
                spark.sql("SELECT 999 AS node"), edges_df, edges_per_task
            )
        )
        == expected
    )


def test_link_cycles_finds_components_without_outbound_links(spark, tables):
    links = {"a": ["b", "b"], "b": ["c", "draft"], "c": ["b", "c"], " ": []}
    posts = [
        {
            "post_id": key,
            "slug": slug,
            "published": True,
            "content_html": "".join(map('<a href="/{}">'.format, targets)),
        }
        for key, (slug, targets) in enumerate(links.items())
    ]
    cycles_df = link_cycles(
        spark,
        tables(
            posts=[
                *posts,
                {"post_id": 9, "slug": "draft", "content_html": '<a href="/a">'},
            ]
        ),
    )
    assert collect_tuples(cycles_df) == [
        (" ", " ", 1, 0, 0),
        ("a", "a", 1, 0, 1),
        ("b", "b", 2, 1, 0),
        ("c", "b", 2, 1, 0),
    ]
