"""Strongly connected components (SCCs): maximal sets of mutually reachable nodes.

Each iteration colours every node with its minimum ancestor and minimum descendant. If these are the same node, it
belongs to that node's SCC. Nodes with different colours cannot share an SCC, so edges between them are dropped, which
partitions the graph by colour. High-degree nodes get the lowest IDs, so one iteration removes a giant component. Each
remaining colour class is solved within one task if it is small enough, and otherwise goes into the next iteration.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from pressmark.operators.components import connected_components
from pressmark.operators.graphs import fixed_links
from pressmark.operators.joins import (
    skew_aware_join,
    lookup,
    union_by_name,
    filter_matched,
)
from pressmark.scratch import materialize, materialize_with_metrics, reopen_in_session
from pressmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

EDGES_PER_TASK = 500_000
# This many low bits of a node ID hold a randomly ordered serial. The high bits encode its degree's order of magnitude.
SERIAL_BITS = 56


def cycle_members(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield (node, leader) for every non-leader node of each SCC, using an iterative form of Tarjan's algorithm."""
    adjacency = defaultdict(list)
    lowlink = {}
    scc_stack = []
    for source, target in edges:
        adjacency[source].append(target)

    def push_node(node: int) -> tuple[int, int]:
        lowlink[node] = len(scc_stack)
        scc_stack.append(node)
        return node, lowlink[node]

    for start in list(adjacency):
        dfs_stack = [] if start in lowlink else [push_node(start)]
        while dfs_stack:
            node, stack_index = dfs_stack[-1]
            if not adjacency[node]:
                dfs_stack.pop()
                while lowlink[node] == stack_index:
                    lowlink[member := scc_stack.pop()] = math.inf
                    if member != node:
                        yield member, node
            elif adjacency[node][-1] in lowlink:
                lowlink[node] = min(lowlink[node], lowlink[adjacency[node].pop()])
            else:
                dfs_stack.append(push_node(adjacency[node][-1]))


def _find_local_components(edges: pa.Table) -> pa.Table:
    leaders = dict(
        cycle_members(zip(edges["source"].to_pylist(), edges["target"].to_pylist()))
    )
    return pa.table(
        {
            "node": pa.array(list(leaders), pa.int64()),
            "leader": pa.array(list(leaders.values()), pa.int64()),
        }
    )


def _join_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both endpoints of each edge, adding ``of_source`` and ``of_target``."""
    for endpoint in ("source", "target"):
        edges = lookup(edges, node_values.toDF(endpoint, f"of_{endpoint}"), endpoint)
    return edges


def _degrees(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (node, n_in, n_out)"
    )
    endpoints = (
        endpoints
        if nodes is None
        else endpoints.union(nodes.selectExpr("node", "0", "0"))
    )
    return endpoints.groupBy("node").agg(
        F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out")
    )


def _contract_chains(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each chain of nodes with in-degree and out-degree 1 into one node. Return the new edges and the merges.

    Colour propagation would otherwise take one step per chain edge. A closed chain is an SCC. Any other chain is
    on a cycle only if its leader is later found to be on one.
    """
    chain_nodes = materialize(
        _degrees(edges).where("n_in = 1 AND n_out = 1").select("node")
    )
    chain_edges = filter_matched(
        filter_matched(edges, chain_nodes.toDF("source"), "source"),
        chain_nodes.toDF("target"),
        "target",
    )
    chains = materialize(connected_components(chain_edges).toDF("node", "leader"))
    remapped_edges = _join_endpoint_values(edges, chains).selectExpr(
        *(
            f"nvl(of_{endpoint}, {endpoint}) AS {endpoint}"
            for endpoint in ("source", "target")
        )
    )
    remaining_edges = materialize(remapped_edges.where("source != target"))
    exit_flags = remaining_edges.selectExpr(
        "source AS leader", "true AS has_exit"
    ).distinct()
    return remaining_edges, lookup(chains, exit_flags, "leader").selectExpr(
        "node", "leader", "has_exit IS NULL AS is_certain"
    )


def _propagate_colours(edges: DataFrame, until_settled: bool) -> tuple[DataFrame, bool]:
    """Return (node, colour) and a convergence flag. A colour is the minimum known ``ancestor`` and ``descendant``.

    Labels propagate in both directions at once, because the graph is unioned with a reversed copy with negative IDs.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, source, target, ~target, ~source) AS (source, target)"
    )
    self_loops = _degrees(edges).selectExpr(
        "stack(2, node, node, ~node, ~node) AS (source, target)"
    )
    aggregations = expr("min(label) AS label"), expr(
        "min(label) < max(IF(source = target, label, NULL)) AS has_moved"
    )
    with fixed_links(bidirectional_edges.union(self_loops)) as links:
        labels = links.rows.where("source = target").selectExpr(
            "source AS node", "greatest(source, ~source) AS label"
        )
        while True:
            labels, metrics = materialize_with_metrics(
                links.advance(labels, *aggregations), moved=count_if("has_moved")
            )
            if not (metrics["moved"] and until_settled):
                break
    colour_expr = "(min(IF(node >= 0, label, NULL)) AS ancestor, min(IF(node < 0, label, NULL)) AS descendant)"
    colours = (
        reopen_in_session(labels, edges.sparkSession)
        .groupBy(expr("greatest(node, ~node)"))
        .agg(expr(colour_expr))
    )
    return materialize(colours.toDF("node", "colour")), not metrics["moved"]


def _iter_merges(
    edges: DataFrame, size: int, edges_per_task: int
) -> Iterator[DataFrame]:
    """Yield (node, leader, is_certain) merge tables, each applying to the graph left by the previous merges."""
    is_certain = lit(True).alias("is_certain")
    while size:
        if size > edges_per_task:
            edges, chains = _contract_chains(edges)
            yield chains
        colours, has_converged = _propagate_colours(
            edges, until_settled=size > edges_per_task
        )
        scc_members = colours.where(
            "colour.ancestor = colour.descendant AND colour.ancestor != node"
        )
        yield scc_members.select("node", expr("colour.ancestor AS leader"), is_certain)

        remaining_edges = _join_endpoint_values(edges, colours).where(
            "of_source = of_target" if has_converged else "true"
        )
        endpoint_exprs = map(
            "IF(of_{0}.ancestor = of_{0}.descendant, of_{0}.ancestor, {0}) AS {0}".format,
            ("source", "target"),
        )
        remaining_edges = remaining_edges.selectExpr(
            *endpoint_exprs, "of_source AS colour"
        ).where("source != target")
        local_edges, metrics = materialize_with_metrics(
            remaining_edges, size=count("*")
        )
        size = 0
        n_tasks = math.ceil(metrics["size"] / edges_per_task)
        if n_tasks > 1:
            edges_with_counts = skew_aware_join(
                local_edges, local_edges.groupBy("colour").count(), "colour"
            )
            is_large = col("count") > edges_per_task
            edges, deferred_metrics = materialize_with_metrics(
                edges_with_counts.where(is_large).select("source", "target"),
                size=count("*"),
            )
            local_edges = edges_with_counts.where(~is_large)
            size = deferred_metrics["size"]
        if n_tasks:
            bucketed_edges = local_edges.select(
                "source", "target", pmod(xxhash64("colour"), lit(n_tasks)).alias("task")
            )
            yield bucketed_edges.groupBy("task").applyInArrow(
                _find_local_components, "node bigint, leader bigint"
            ).select("*", is_certain)


def _resolve_leaders(merges: list[DataFrame]) -> DataFrame:
    """Return (node, leader) for every node on a cycle by resolving the merges in reverse order."""
    resolved = merges[0].selectExpr("node AS leader", "leader AS final").limit(0)
    for merge in reversed(merges):
        confirmed_merges = lookup(merge, resolved, "leader").where(
            "is_certain OR final IS NOT NULL"
        )
        assignments = confirmed_merges.selectExpr(
            "explode(array(node, leader))", "coalesce(final, leader)"
        )
        resolved = materialize(resolved.union(assignments).distinct())
    return resolved.toDF("node", "leader")


def strongly_connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, first_node, n_nodes, n_entries, n_exits) for each ``node`` and each (source, target) edge endpoint.

    The last four columns describe the node's SCC: its minimum node, size, and incoming and outgoing edge counts.
    A node on no cycle forms a singleton SCC. Edges must be distinct and have non-null endpoints.
    ``edges_per_task`` does not affect the result.
    """
    edges = materialize(edges.select("source", "target").where("source != target"))
    degree_prefix = expr(
        f"shiftleft(127 - floor(log2(1D + double(n_in) * n_out)), {SERIAL_BITS})"
    )
    randomized_nodes = _degrees(edges, nodes).sortWithinPartitions(xxhash64("node"))
    node_ids = materialize(
        randomized_nodes.select(
            "node", (degree_prefix + monotonically_increasing_id()).alias("number")
        )
    )
    indexed_edges = _join_endpoint_values(edges, node_ids).selectExpr(
        "of_source AS source", "of_target AS target"
    )
    indexed_edges, metrics = materialize_with_metrics(indexed_edges, size=count("*"))

    members = node_ids.toDF("node", "leader")
    if merges := list(_iter_merges(indexed_edges, metrics["size"], edges_per_task)):
        node_leaders = lookup(
            node_ids, _resolve_leaders(merges).toDF("number", "leader"), "number"
        )
        members = node_leaders.selectExpr("node", "coalesce(leader, number) AS leader")
    boundary_edges = _join_endpoint_values(edges, members).where(
        "of_source != of_target"
    )
    boundary_endpoints = boundary_edges.selectExpr(
        "stack(2, of_source, 0, 1, of_target, 1, 0) AS (leader, n_in, n_out)",
        "NULL AS node",
    )
    by_component = union_by_name(
        [members.selectExpr("*", "0 AS n_in", "0 AS n_out"), boundary_endpoints]
    ).groupBy("leader")
    totals = by_component.agg(
        F.min("node"), count("node"), F.sum("n_in"), F.sum("n_out")
    )
    component_stats = totals.toDF(
        "leader", "first_node", "n_nodes", "n_entries", "n_exits"
    )
    return skew_aware_join(members, component_stats, "leader").drop("leader")
