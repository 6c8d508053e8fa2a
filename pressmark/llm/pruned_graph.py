"""A directed nearest-neighbour graph with robust pruning, built over the unit vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019). Nodes are inserted in batches of increasing size, and searches are
vectorized across each batch. Adjacency arrays use the node count as the sentinel for "no edge".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pressmark.llm import arrays

# Searches start from the ENTRY_POINTS nearest landmarks to avoid getting stuck in a distant cluster. The landmarks
# are the first LANDMARKS * sqrt(graph size) nodes.
ENTRY_POINTS, LANDMARKS = 16, 4
BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters: maximum out-degree, candidate search beam width, and pruning relaxation factor."""

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def _append_zero_vector(unit_vectors: np.ndarray) -> np.ndarray:
    return np.vstack([unit_vectors, np.zeros_like(unit_vectors[:1])]).astype(np.float32)


def _distances(
    padded: np.ndarray, origins: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return squared distances from each origin to its row of nodes, with infinity for sentinel entries."""
    squared = np.maximum(
        2 - 2 * (padded.take(nodes, axis=0) @ origins[:, :, None])[:, :, 0], 0
    )
    return np.where(nodes == len(padded) - 1, np.float32(np.inf), squared)


def _keys(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack (distance, node) pairs into integer sort keys. The lowest bit is reserved for a flag."""
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & (2**32 - 1)) >> 1


def landmark_count(size: int) -> int:
    """Return the number of landmark nodes each query is compared with before graph traversal."""
    return min(size, LANDMARKS * math.isqrt(size))


def _entry_points(landmarks: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.argpartition(
        -queries @ landmarks.T, min(ENTRY_POINTS, len(landmarks)) - 1
    )[:, :ENTRY_POINTS]


def _search(
    padded: np.ndarray,
    edges: np.ndarray,
    n_inserted: int,
    queries: np.ndarray,
    beam_width: int,
):
    """Run a beam search and return the nearest visited nodes and the expanded nodes for each query."""
    sentinel = len(padded) - 1
    rows = np.arange(len(queries))
    unvisited = np.ones((len(queries), len(padded)), bool)
    row_offsets = rows[:, None] * len(padded)
    candidates = _entry_points(padded[: landmark_count(n_inserted)], queries)
    beam = np.zeros((len(queries), 0), np.int64)
    expanded = []
    while True:
        candidates = np.where(
            unvisited.take(row_offsets + candidates), candidates, sentinel
        )
        unvisited.put(row_offsets + candidates, False)
        beam = np.sort(
            np.hstack(
                [
                    beam,
                    _keys(_distances(padded, queries, candidates), candidates)
                    | (candidates == sentinel),
                ]
            )
        )[:, :beam_width]
        next_idx = (beam & 1).argmin(axis=1)
        next_keys = beam[rows, next_idx]
        if (next_keys & 1).all():
            return _decode_node_ids(beam), np.stack(expanded, axis=1)
        beam[rows, next_idx] |= 1
        expanded.append(np.where(next_keys & 1, sentinel, _decode_node_ids(next_keys)))
        candidates = edges[expanded[-1]]


def robust_prune(
    padded: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's out-edges from its candidates, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to an already selected neighbour than to the node.
    """
    sentinel = len(padded) - 1
    rows = np.arange(len(nodes))
    candidates = np.where(candidates == nodes[:, None], sentinel, candidates)
    keys = np.sort(_keys(_distances(padded, padded[nodes], candidates), candidates))
    candidates = _decode_node_ids(keys)
    distances = (keys >> 32).astype(np.int32).view(np.float32)
    vectors = padded.take(candidates, axis=0)
    keep_mask = (
        vectors @ vectors.mT < (1 - distances / (2 * config.alpha**2))[:, None, :]
    )
    is_eligible = (candidates != sentinel) & (np.diff(keys, prepend=-1) != 0)
    edges = np.full((len(nodes), config.degree), sentinel)
    for slot in range(config.degree):
        nearest = is_eligible.argmax(axis=1)
        edges[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], sentinel
        )
        is_eligible &= keep_mask[rows, nearest]
        is_eligible[rows, nearest] = False
    return edges


def build_graph(unit_vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the adjacency array for vectors supplied in random order.

    Each node gets a final edge to the next node, which guarantees that every node is reachable.
    """
    size = len(unit_vectors)
    padded = _append_zero_vector(unit_vectors)
    degree = config.degree
    # The second half of each row buffers reverse edges, so nodes need pruning less often.
    edges = np.full((size + 1, 2 * degree), size)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        for start in range(0, len(nodes), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            edges[nodes[batch], :degree] = robust_prune(
                padded, nodes[batch], candidates[batch], config
            )
        edges[nodes, degree:] = size

    n_inserted = 1
    while n_inserted < size:
        new_nodes = np.arange(
            n_inserted, min(size, n_inserted + min(BATCH_SIZE, 1 + n_inserted // 2))
        )
        prune(
            new_nodes,
            _search(padded, edges, n_inserted, padded[new_nodes], config.beam)[1],
        )
        reverse_edges = np.sort(
            (edges[new_nodes] << 32 | new_nodes[:, None])[edges[new_nodes] < size]
        )
        while len(reverse_edges):
            targets = reverse_edges >> 32
            sources = reverse_edges & (2**32 - 1)
            unique_targets, edge_counts = np.unique(targets, return_counts=True)
            slots = arrays.ranges(
                (edges[unique_targets] < size).sum(axis=1), edge_counts
            )
            has_capacity = slots < 2 * degree
            edges[targets[has_capacity], slots[has_capacity]] = sources[has_capacity]
            reverse_edges = reverse_edges[~has_capacity]
            full_nodes = np.unique(targets[~has_capacity])
            prune(full_nodes, edges[full_nodes])
        n_inserted += len(new_nodes)
    over_degree_nodes = np.flatnonzero(edges[:, degree] < size)
    prune(over_degree_nodes, edges[over_degree_nodes])
    return np.column_stack([edges[:size, :degree], np.roll(np.arange(size), -1)])


def beam_search(
    unit_vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first."""
    padded = _append_zero_vector(unit_vectors)
    edges = np.vstack([edges, np.full_like(edges[:1], len(unit_vectors))])
    neighbours = np.full((len(queries), beam_width), len(unit_vectors))
    for start in range(0, len(queries), BATCH_SIZE):
        nearest, _ = _search(
            padded,
            edges,
            len(unit_vectors),
            queries[start : start + BATCH_SIZE].astype(np.float32),
            beam_width,
        )
        neighbours[start : start + BATCH_SIZE, : nearest.shape[1]] = nearest
    return neighbours
