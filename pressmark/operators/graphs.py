"""Graph algorithms implemented as iterative joins and aggregations.

Edges have the columns ``source`` and ``target``. Every superstep pre-aggregates the messages sent
to a node, and the outgoing edges of hubs are salted, so a node with a third of all edges is never
processed by a single task. Each pass plans a few supersteps, checkpoints the state to shared
storage, and collects convergence metrics during the same write.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pressmark.functions.columns import alias_columns
from pressmark.operators.joins import (
    skew_join_condition,
    skew_aware_join,
    union_by_name,
    filter_unmatched,
)
from pressmark.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metrics,
    reopen_in_session,
)
from pressmark.session import session_with_overrides

STEPS_PER_PASS = 8
JUMPS_PER_PASS = 5
RESCALED_PASSES = 8
LINKS_PER_TASK = 1_000_000
MIN_TASKS = 2
STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
}


class PartitionedLinks(NamedTuple):
    """Edges partitioned and sorted by join key. ``hubs`` holds (node, parts) if any source is salted."""

    rows: DataFrame
    hubs: DataFrame | None

    def advance(
        self, state: DataFrame, *aggregations: Column, steps: int = STEPS_PER_PASS
    ) -> DataFrame:
        """Plan one pass. Each superstep sends every node's state along its edges and aggregates it by target."""
        for _ in range(steps):
            join_condition = "node = source"
            if self.hubs is not None:
                all_salts = explode(
                    sequence(lit(0).cast("bigint"), coalesce("parts", lit(1)) - 1)
                )
                state = state.join(self.hubs, "node", "left").withColumn(
                    "copy", all_salts
                )
                join_condition += " AND copy = part"
            state = (
                state.join(self.rows, expr(join_condition))
                .groupBy(expr("target AS node"))
                .agg(*aggregations)
            )
        return state


@contextmanager
def fixed_links(links: DataFrame) -> Iterator[PartitionedLinks]:
    """Materialize the edges and cache them, partitioned by source, for the duration of the context.

    The edges are not shuffled again. Without hubs, a superstep needs only one shuffle, because each aggregation's
    output is already partitioned for the next join. This requires a fixed partition count, so the edges use a
    separate session with adaptive query execution (AQE) disabled.
    """
    links, metrics = materialize_with_metrics(links, size=F.count("*"))
    num_partitions = max(MIN_TASKS, math.ceil(metrics["size"] / LINKS_PER_TASK))
    spark = session_with_overrides(
        links.sparkSession,
        STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )
    links = reopen_in_session(links, spark)
    # A hub has more than half a task's worth of edges, so there are at most two hubs per task.
    salt_counts = links.groupBy(col("source").alias("node")).agg(
        ceil(F.count("*") * 2 / LINKS_PER_TASK).alias("parts")
    )
    hubs, partition_keys = None, ["source"]
    if (
        2 * metrics["size"] > LINKS_PER_TASK
        and not (hub_nodes := materialize(salt_counts.where("parts > 1"))).isEmpty()
    ):
        hubs = broadcast(hub_nodes)
        partition_keys = ["source", "part"]
        salt = pmod(xxhash64("target"), coalesce("parts", lit(1))).alias("part")
        links = links.join(hubs, expr("source = node"), "left").select(
            *links.columns, salt
        )
    partitioned = (
        links.repartition(num_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        yield PartitionedLinks(partitioned, hubs)
    finally:
        partitioned.unpersist()


def _rescaling_factor(metrics: Mapping[str, float]) -> float:
    """Return the factor that scales scores to a steady-state total, or 1 if they are far from convergence."""
    if abs(metrics["drift"]) > metrics["nodes"] / 2:
        return 1.0
    return (1 - metrics["drift"] / metrics["total"]) / (
        1 - metrics["drift"] / metrics["nodes"]
    )


def _degrees(links: DataFrame) -> DataFrame:
    """Return (node, n_in, n_out) for each node, excluding its self-loop."""
    endpoints = links.selectExpr(
        "inline(array((source AS node, 0 AS n_in, 1 AS n_out), (target AS node, 1 AS n_in, 0 AS n_out)))"
    )
    return endpoints.groupBy("node").agg(
        expr("sum(n_in) - 1 AS n_in"), expr("sum(n_out) - 1 AS n_out")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank as (node, n_in, n_out, score), with a relative error of at most ``tolerance``.

    Edges must be distinct and contain no self-loops. Ranks are proportional to the solution of
    ``score = 1 + damping * inflow``, which avoids summing over dangling nodes in each superstep.
    The largest absolute score change in a superstep bounds the relative error of every score.
    Scores are rescaled after each of the first passes to remove the slowest-decaying error component.
    Edges are materialized once, and degrees are carried in the node state. Each pass runs the number of
    remaining supersteps estimated from the observed convergence rate, capped to limit the plan size.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and less than 1")

    def previous_value(name: str) -> Column:
        return expr(f"max(IF(source = target, {name}, NULL))")

    score = 1 + damping * expr("sum(IF(source = target, 0, score / n_out))")
    aggregations = {
        "n_in": previous_value("n_in"),
        "n_out": previous_value("n_out"),
        "score": score,
        "move": score - previous_value("score"),
    }
    aggregations = alias_columns(
        aggregations | {"earlier_move": previous_value("move")}
    )
    metric_exprs = {
        "nodes": F.count("*"),
        "total": F.sum("score"),
        "drift": F.sum("move"),
        "largest_move": F.max(F.abs("move")),
        "rate": try_divide(F.sum(F.abs("move")), F.sum(F.abs("earlier_move"))),
    }
    # The total is also approximate, so normalizing by it can double a score's error.
    convergence_threshold = tolerance / (2 + tolerance)
    steps = STEPS_PER_PASS
    # Self-loops contribute no score, but preserve each node and its state across supersteps.
    self_loops = nodes.selectExpr("node AS source", "node AS target")
    with fixed_links(edges.select("source", "target").union(self_loops)) as links:
        ranks, checkpoints = (
            _degrees(links.rows).selectExpr("*", "1D AS score", "0D AS move"),
            IterationCheckpoints(),
        )
        for completed_passes in count(1):
            with checkpoints.next():
                ranks, metrics = materialize_with_metrics(
                    links.advance(ranks, *aggregations, steps=steps), **metric_exprs
                )
            if not metrics["nodes"] or metrics["largest_move"] <= convergence_threshold:
                break
            if completed_passes <= RESCALED_PASSES:
                ranks = ranks.withColumn(
                    "score", col("score") * _rescaling_factor(metrics)
                )
            convergence_rate = min(metrics["rate"] or damping, damping)
            steps = min(
                STEPS_PER_PASS,
                1
                + math.ceil(
                    math.log(
                        convergence_threshold / metrics["largest_move"],
                        convergence_rate,
                    )
                ),
            )
    normalized_score = (col("score") / metrics["total"]).alias("score")
    return reopen_in_session(ranks, nodes.sparkSession).select(
        "node", "n_in", "n_out", normalized_score
    )


def multi_source_bfs(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, depth, start) for each node reachable from the ``node`` values of ``starts``.

    ``depth`` is the shortest distance from any start node, and ``start`` is the smallest start node at
    that distance. Each pass expands only the frontier of the previous pass.
    """
    # Zero-length self-loops preserve the state of visited nodes across supersteps.
    forward_edge = struct("source", "target", lit(1).alias("length"))
    self_loop = struct(col("target").alias("source"), "target", lit(0).alias("length"))
    shortest_path = expr(
        "min((best.depth + length AS depth, best.start AS start)) AS best"
    )
    starts = materialize(
        starts.distinct().selectExpr("node", "(0 AS depth, node AS start) AS best")
    )
    with fixed_links(
        edges.select(inline(array(forward_edge, self_loop))).distinct()
    ) as links:
        visited = frontier = reopen_in_session(starts, links.rows.sparkSession)
        checkpoints = IterationCheckpoints()
        for depth in count(STEPS_PER_PASS, STEPS_PER_PASS):
            merged = (
                visited.union(links.advance(frontier, shortest_path))
                .groupBy("node")
                .agg(F.min("best").alias("best"))
            )
            with checkpoints.next():
                visited, metrics = materialize_with_metrics(
                    merged, deepest=F.max("best.depth")
                )
            if metrics["deepest"] != depth:
                break
            frontier = visited.where(col("best.depth") == depth)
    return reopen_in_session(visited, starts.sparkSession).select("node", "best.*")


def count_two_hop_neighbours(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return (node, n_reached), counting distinct nodes reached via an edge in ``first`` and then one in ``second``.

    A node's highest-degree neighbour contributes only its out-degree, which avoids enumerating paths through a hub.
    The other neighbours contribute the targets it does not cover. Edges are deduplicated, edges with a null
    endpoint are ignored, and nodes with no two-hop neighbours are omitted.
    """
    first = first.selectExpr("source AS node", "target AS via").dropna().distinct()
    second = materialize(
        second.selectExpr("source AS via", "target").dropna().distinct()
    )
    neighbour_degrees = skew_aware_join(first, second.groupBy("via").count(), "via")
    top_neighbours = materialize(
        neighbour_degrees.groupBy("node").agg(
            F.max(struct("count", "via")).alias("busiest")
        )
    )
    other_neighbours = skew_aware_join(first, top_neighbours, "node").where(
        "via != busiest.via"
    )
    other_targets = (
        skew_aware_join(other_neighbours, second, "via")
        .select("node", "busiest.via", "target")
        .distinct()
    )
    additional_counts = filter_unmatched(
        other_targets, second, ["via", "target"]
    ).selectExpr("node", "1L AS count")
    counts = union_by_name(
        [top_neighbours.select("node", "busiest.count"), additional_counts]
    )
    return counts.groupBy("node").agg(F.sum("count").alias("n_reached"))


def resolve_chains(steps: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Resolve chains of (source, target, is_goal) edges, one per source, to (source, target, is_goal, hops).

    A path terminates at the first target that is a goal or has no outgoing edge. ``target`` and
    ``hops`` are null if the path never terminates or exceeds ``max_hops``. Each pass uses pointer jumping
    to extend unresolved paths by the previous pass's paths, so the distance covered grows geometrically.
    """
    jump_exprs = (
        "source",
        "coalesce(onward.target, target) AS target",
        "coalesce(onward.is_goal, is_goal) AS is_goal",
        "hops + coalesce(onward.hops, 0) AS hops",
        "onward.open_end",
    )
    paths = materialize(
        steps.selectExpr(
            "source",
            "target",
            "is_goal",
            "1L AS hops",
            "IF(is_goal, NULL, target) AS open_end",
        )
    )
    hops_covered = 1
    checkpoints = IterationCheckpoints()
    while max_hops is None or hops_covered <= max_hops:
        successors = paths.selectExpr(
            "source AS start", "struct(target, is_goal, hops, open_end) AS onward"
        )
        unresolved = paths.where("open_end IS NOT NULL")
        for _ in range(JUMPS_PER_PASS):
            unresolved = unresolved.join(
                successors, skew_join_condition({"open_end": "start"}), "left"
            ).selectExpr(*jump_exprs)
        hops_covered *= JUMPS_PER_PASS + 1
        with checkpoints.next():
            paths, metrics = materialize_with_metrics(
                union_by_name([paths.where("open_end IS NULL"), unresolved]),
                longest=expr("max(IF(open_end IS NULL, hops, 0))"),
            )
        # Every suffix of a finite path is also a path, so lengths are contiguous. After a gap, only cycles remain.
        if (metrics["longest"] or 0) < hops_covered - 1:
            break
    is_resolved = isnull("open_end") & (
        col("hops") <= (hops_covered if max_hops is None else max_hops)
    )
    return paths.select(
        "source",
        when(is_resolved, col("target")).alias("target"),
        "is_goal",
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )
