"""Connected components of a graph with integer node IDs, computed by iterative contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, xxhash64

from pressmark.operators.joins import skew_aware_join, lookup
from pressmark.scratch import materialize_with_metrics
from pressmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum Arrow batches that a task contracts at once: two million edges at Spark's default batch size.
MAX_BUFFERED_BATCHES = 200


def min_component_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's component, for nodes numbered from 0."""
    parents = np.arange(size)
    while (is_unmerged := parents[left] != parents[right]).any():
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with one edge from each node to the lowest-ranked node in its local component."""
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        sources, targets, source_ranks, target_ranks = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        endpoints = np.concatenate([sources, targets])
        _, first_indices, local_ids = np.unique(
            np.concatenate([source_ranks, target_ranks]),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        centres = nodes[min_component_labels(len(nodes), *np.split(local_ids, 2))]
        yield pa.record_batch({"source": nodes, "target": centres})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node with an edge to another node. The component ID is a member's node ID.

    In each iteration, every task first contracts its partition's edges into stars. Edges are not
    partitioned by node for this step, so high-degree nodes cause no skew. Each node is then merged into
    its lowest-ranked star centre to contract the graph. Ranks are re-randomized every iteration, so
    even a long chain shrinks by a constant fraction each time (based on Bögeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges = edges.selectExpr("bigint(source) AS source", "bigint(target) AS target")
    merges = []
    for seed in count():
        # For a fixed seed, xxhash64 permutes the 64-bit integers, so a rank uniquely identifies its node.
        source_rank, target_rank = (
            xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
        )
        ranked_edges = edges.where("source != target").select(
            "source", "target", source_rank, target_rank
        )
        edges, metrics = materialize_with_metrics(
            ranked_edges.mapInArrow(_contract_to_stars, "source bigint, target bigint"),
            edges=F.count("*"),
        )
        if not metrics["edges"]:
            break
        merges.append(
            edges.groupBy("source").agg(min_by("target", target_rank).alias("leader"))
        )
        for _ in ("source", "target"):
            edges = skew_aware_join(edges, merges[-1], "source").selectExpr(
                "target AS source", "leader AS target"
            )
        edges = edges.distinct()

    labels = (merges.pop() if merges else edges).toDF("node", "component")
    for leaders in reversed(merges):
        labelled = lookup(leaders, labels.toDF("leader", "component"), "leader")
        labels = labelled.selectExpr(
            "source AS node", "coalesce(component, leader) AS component"
        )
    return labels
