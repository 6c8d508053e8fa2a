"""Tests comparing the graph algorithms with Python reference implementations."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pressmark.operators import graphs
from pressmark.operators.components import connected_components
from pressmark.plans.charts.jobs import chart_families
from pressmark.plans.links import jobs
from pressmark.plans.plain_sql import plain_sql
from pressmark.session import settings
from tests.support import assert_matches_sql, connect_duckdb, collect_tuples

# Disable partition coalescing and auto-broadcast joins so a small graph runs across several tasks like a large one.
DISTRIBUTED_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def exact_ranks(nodes, edges, damping=0.85) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[node_index[target], node_index[source]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def breadth_first(start_nodes, edges) -> dict:
    visited = frontier = {start: (0, start) for start in start_nodes}
    while frontier:
        candidates = [
            (frontier[source], target)
            for source, target in edges
            if source in frontier and target not in visited
        ]
        frontier = {
            target: (depth + 1, start)
            for (depth, start), target in sorted(candidates, reverse=True)
        }
        visited = visited | frontier
    return visited


def groups_of(edges) -> set[frozenset]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


@pytest.fixture(scope="module")
def site_graph(small):
    with connect_duckdb(small) as connection:
        nodes = [slug for (slug,) in connection.sql(plain_sql("live_slugs")).fetchall()]
        return nodes, [
            edge[:2] for edge in connection.sql(plain_sql("post_link_graph")).fetchall()
        ]


def test_page_rank_matches_reference_on_site_graph(spark, small, site_graph):
    nodes, edges = site_graph
    ranked = jobs.post_link_rank(spark, small).collect()
    assert {row.slug: row.score for row in ranked} == pytest.approx(
        exact_ranks(nodes, edges), rel=1e-3
    )
    assert sum(row.score for row in ranked) == pytest.approx(1)
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    assert all(
        (row.n_in, row.n_out) == (in_degree[row.slug], out_degree[row.slug])
        for row in ranked
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([], id="no links"),
        pytest.param(
            [(node, 0) for node in range(1, 30)] + [(0, 1)], id="hub in a trap"
        ),
        pytest.param(
            [(node, node + 1) for node in range(25)] + [(27, 28), (28, 27)],
            id="chain and cycle",
        ),
    ],
)
def test_page_rank_matches_reference_on_degenerate_graphs(spark, edges):
    ranks_df = graphs.page_rank(
        spark.range(30).toDF("node"),
        spark.createDataFrame(edges, "source long, target long"),
    )
    assert {row.node: row.score for row in ranks_df.collect()} == pytest.approx(
        exact_ranks(range(30), edges), rel=1e-3
    )


def test_hub_salting_preserves_ranks_and_depths(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 16)
    edges = (
        [(0, node) for node in range(1, 29)]
        + [(node, 0) for node in range(1, 20)]
        + [(28, 29)]
    )
    nodes_df = spark.range(30).toDF("node")
    edges_df = spark.createDataFrame(edges, "source long, target long")
    ranks = dict(collect_tuples(graphs.page_rank(nodes_df, edges_df), "node", "score"))
    assert ranks == pytest.approx(exact_ranks(range(30), edges), rel=1e-3)
    visited = collect_tuples(
        graphs.multi_source_bfs(nodes_df.where("node = 1"), edges_df)
    )
    assert visited == sorted(
        (node, *depth_and_start)
        for node, depth_and_start in breadth_first([1], edges).items()
    )


def test_click_depth_matches_reference_on_site_graph(spark, small, site_graph):
    nodes, edges = site_graph
    with connect_duckdb(small) as connection:
        hubs = connection.sql(
            "SELECT slug FROM posts_gdocs WHERE published AND post_type IN ('homepage', 'topic-page')"
        )
        visited = breadth_first(
            [slug for (slug,) in hubs.fetchall() if slug is not None], edges
        )
    assert collect_tuples(jobs.click_depth(spark, small)) == sorted(
        (node, *visited.get(node, (None, None))) for node in nodes
    )


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_start_node(spark):
    edges = [(node, node + 1) for node in range(2, 22)] + [
        (1, 2),
        (0, 2),
        (9, 3),
        (22, 0),
        (30, 5),
    ]
    with settings(spark, DISTRIBUTED_SETTINGS):
        depths_df = graphs.multi_source_bfs(
            spark.range(2).toDF("node"),
            spark.createDataFrame(edges, "source long, target long"),
        )
        assert {
            row.node: (row.depth, row.start) for row in depths_df.collect()
        } == breadth_first([0, 1], edges)


def test_connected_components_span_partitions(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in range(1, 700)),
        (0, 0),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(1000, 1600), 2)) for _ in range(250)]
    rng.shuffle(edges)
    with settings(spark, DISTRIBUTED_SETTINGS):
        labels = connected_components(
            spark.createDataFrame(edges, "source long, target long").repartition(8)
        ).collect()
    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert set(map(frozenset, members.values())) == groups_of(edges)
    assert len(labels) == sum(map(len, members.values()))


def test_chart_families_match_reference_on_sample_data(spark, small):
    with connect_duckdb(small) as connection:
        edges = [
            (chart, f"variable {variable}")
            for chart, variable in connection.sql(
                plain_sql("chart_variables")
            ).fetchall()
        ]
        edges += connection.sql("SELECT chart_id, chart_id FROM charts").fetchall()
    families = [
        [member for member in component if isinstance(member, int)]
        for component in groups_of(edges)
    ]
    assert collect_tuples(chart_families(spark, small)) == sorted(
        (chart, min(f), len(f)) for f in families for chart in f
    )


def test_charts_without_shared_variables_form_singleton_families(spark, tables):
    variables_by_chart = {1: [5], 2: [5], 3: ["5"], 4: [], 5: []}
    charts = [
        {
            "chart_id": chart,
            "config": json.dumps({"dimensions": [{"variableId": v} for v in ids]}),
        }
        for chart, ids in variables_by_chart.items()
    ]
    assert collect_tuples(chart_families(spark, tables(charts=charts))) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_resolves_long_redirect_chains_and_detects_loops(spark, tables):
    redirects = [
        (f"{prefix}{hop + 1}", f"{prefix}{hop}")
        for prefix, length in (("live", 230), ("dead", 37))
        for hop in range(length)
    ]
    redirects += [
        ("a", "live0"),
        ("a", "b"),
        ("b", "a"),
        ("into", "a"),
        ("self", "self"),
        ("live0", "live2"),
        ("live9", None),
    ]
    folder = tables(
        posts=[{"post_id": 1, "slug": "live0", "published": True}],
        slug_redirects=[
            {"redirect_id": n, "kind": "post", "slug": old, "to_slug": new}
            for n, (old, new) in enumerate(redirects)
        ],
        charts=[
            {"chart_id": hop, "config": json.dumps({"originUrl": f"/live{hop}"})}
            for hop in (0, 5, 6)
        ],
    )
    resolved_df = jobs.resolve_redirect_chains(spark, folder)
    expected_subset = {
        ("live230", "live", "live0", 230),
        ("live0", "live", "live0", 3),
        ("into", "loop", None, None),
    }
    assert expected_subset <= set(collect_tuples(resolved_df))
    assert_matches_sql(resolved_df, folder, plain_sql("resolve_redirect_chains"))
    assert collect_tuples(jobs.triage_broken_origins(spark, folder)) == [
        (5, "live5", "redirected", "live0", 5),
        (6, "live6", "dead", None, None),
    ]
    assert collect_tuples(jobs.charts_broken_origin_url(spark, folder), "chart_id") == [
        (5,),
        (6,),
    ]


def test_two_hop_count_deduplicates_targets_in_skewed_graph(spark):
    rng = random.Random(12)
    first_hop = [
        (rng.randrange(60), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    ]
    second_hop = [
        (rng.choice([0, rng.randrange(25)]), rng.randrange(200)) for _ in range(400)
    ]
    pairs = {
        (node, target)
        for node, via in first_hop
        for source, target in second_hop
        if via == source
    }
    edge_dfs = (
        spark.createDataFrame(
            [*rows, (None, 1), (1, None)], "source bigint, target bigint"
        )
        for rows in (first_hop, second_hop)
    )
    with settings(spark, DISTRIBUTED_SETTINGS):
        assert dict(
            collect_tuples(graphs.count_two_hop_neighbours(*edge_dfs))
        ) == Counter(node for node, _ in pairs)
