"""Approximate nearest neighbour search by cosine similarity, using beam search over a robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew, and duplicates within a shard
share one node. Query blocks are cogrouped with *racks* (groups of shards), and each rack returns only its top-k
results. Neither side is broadcast or collected.

The larger a shard, the smaller the fraction of it that a search visits. Shard size therefore grows with the table,
up to what fits in a task, and the beam width grows with shard size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from pressmark.llm import arrays
from pressmark.llm.pruned_graph import BATCH_SIZE, GraphConfig, beam_search, build_graph
from pressmark.operators.joins import flag_matches, salted_join
from pressmark.scratch import materialize

INDEX_SCHEMA = "dimensions int, shard bigint, node bigint, vec_id bigint, embedding array<double>, edges array<bigint>"
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
TILE_KEY = ("dimensions", "rack", "block")
# Shard size is capped at this factor times sqrt(row count), so that modest tables still run as several tasks.
ROWS_PER_ROOT = 32
MIN_BEAM_WIDTH = 64


class TileSize(NamedTuple):
    """Number of shards and queries a task holds at once. Larger tiles shuffle less and give the same result."""

    shards: int = 2
    queries: int = 32768


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, deduplicated by id."""
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated_df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.withColumn("dimensions", F.size("embedding"))


def _partition_vectors(
    vectors: DataFrame, size: Column | int, partition_col: str
) -> DataFrame:
    """Hash-partition the valid rows into groups of about ``size`` vectors of the same dimension."""
    valid_df = materialize(_filter_valid_vectors(vectors))
    partition_counts = valid_df.groupBy("dimensions").agg(
        ceil(count("*") / size).alias("parts")
    )
    return (
        salted_join(valid_df, partition_counts, "dimensions")
        .withColumn(partition_col, pmod(xxhash64("vec_id"), "parts"))
        .drop("parts")
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, scaling each by a power of two to prevent overflow without changing cosines."""
    vectors = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count, since Spark would otherwise coalesce these compute-heavy groups by byte size."""
    return df.repartition(4 * _get_shuffle_partitions(df), *keys)


def build_index(
    vectors: DataFrame,
    shard_size: int = 32768,
    graph_config: GraphConfig = GraphConfig(),
) -> DataFrame:
    """Build an index over (vec_id, embedding), with one row per vector, that can be stored and reused.

    Null ids are dropped, as are vectors that are null, empty or zero, or contain a null or non-finite value.
    For duplicate ids, the smallest vector is kept. Vectors of different dimensions are indexed separately.
    Other columns are ignored, and empty input gives an empty index. ``shard_size`` limits the vectors per graph.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unit_vectors = _l2_normalize(_to_scaled_matrix(shard)).astype(np.float32)
        _, unique_indices, node_ids = np.unique(
            unit_vectors, axis=0, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_indices))
        node_ids = np.argsort(order)[node_ids]
        edges = build_graph(unit_vectors[unique_indices[order]], graph_config)[node_ids]
        edge_mask = (edges < len(unique_indices)) & np.isin(
            np.arange(len(shard)), unique_indices
        )[:, None]
        adjacency_lists = arrays.list_array(edge_mask.sum(axis=1), edges[edge_mask])
        shard = shard.select(["dimensions", "shard", "vec_id", "embedding"])
        return shard.add_column(2, "node", pa.array(node_ids)).append_column(
            "edges", adjacency_lists
        )

    target_size = least(lit(shard_size), ROWS_PER_ROOT * sqrt(count("*")))
    sharded_df = _repartition_fixed(
        _partition_vectors(vectors, target_size, "shard"), "dimensions", "shard"
    )
    return materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            build_shard_index, INDEX_SCHEMA
        )
    )


# Takes a shard and returns a function mapping unit query vectors to candidate row indices, padded with -1.
CandidateGenerator = Callable[[pa.Table], Callable[[np.ndarray], np.ndarray]]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores in each row, breaking ties by smaller id."""
    top_indices = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(ids, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, generator: CandidateGenerator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and exact cosine similarities per query. Unused slots have a score of -inf."""
    vectors = _to_scaled_matrix(shard)
    ids = shard["vec_id"].to_numpy()
    get_candidates = generator(shard)
    norms = np.linalg.norm(vectors, axis=1)
    top_ids = np.zeros((len(query_block), k), np.int64)
    top_scores = np.full((len(query_block), k), -np.inf)
    for offset in range(0, len(query_block), BATCH_SIZE):
        batch = query_block.slice(offset, BATCH_SIZE)
        query_vectors = _to_scaled_matrix(batch)
        candidates = get_candidates(_l2_normalize(query_vectors))
        norm_products = (
            np.linalg.norm(query_vectors, axis=1)[:, None] * norms[candidates]
        )
        scores = (vectors[candidates] * query_vectors[:, None]).sum(
            axis=2
        ) / norm_products
        scores[
            (candidates < 0) | (ids[candidates] == batch["vec_id"].to_numpy()[:, None])
        ] = -np.inf
        output_slice = np.s_[offset : offset + BATCH_SIZE, : candidates.shape[1]]
        top_ids[output_slice], top_scores[output_slice] = _best(
            ids[candidates], scores, k
        )
    return top_ids, top_scores


def _search_tile(
    rack: pa.Table, query_block: pa.Table, k: int, generator: CandidateGenerator
) -> pa.Table:
    """Search a rack's shards sequentially, keeping only a running top ``k`` per query."""
    if not len(rack) or not len(query_block):
        return RESULT_SCHEMA.empty_table()
    rack = rack.sort_by([("shard", "ascending"), ("vec_id", "ascending")])
    ids = np.zeros((len(query_block), 0), np.int64)
    scores = np.zeros((len(query_block), 0))
    _, offsets, sizes = np.unique(
        rack["shard"].to_numpy(), return_index=True, return_counts=True
    )
    for offset, size in zip(offsets, sizes):
        new_ids, new_scores = _search_shard(
            rack.slice(offset, size), query_block, k, generator
        )
        ids, scores = _best(
            np.hstack([ids, new_ids]), np.hstack([scores, new_scores]), k
        )
    is_valid = np.isfinite(scores)
    return pa.table(
        [
            np.repeat(query_block["vec_id"].to_numpy(), is_valid.sum(axis=1)),
            ids[is_valid],
            scores[is_valid],
        ],
        schema=RESULT_SCHEMA,
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    tile: TileSize,
    generator: CandidateGenerator,
) -> DataFrame:
    """Cogroup each query block with each rack, score the candidates from ``generator``, and keep the top ``k``."""
    query_blocks = materialize(_partition_vectors(queries, tile.queries, "block"))
    # Put multiple shards in a rack only once there is a rack for every task.
    num_shards = F.max("shard") + 1
    num_racks = greatest(
        ceil(num_shards / tile.shards),
        least(num_shards, lit(_get_shuffle_partitions(index))),
    )
    counts_df = index.groupBy("dimensions").agg(num_racks.alias("racks"))
    counts_df = counts_df.join(
        query_blocks.groupBy("dimensions").agg((F.max("block") + 1).alias("blocks")),
        "dimensions",
    )

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, count_col: str
    ) -> GroupedData:
        df = df.withColumn(
            partition_col, explode(sequence(lit(0), col(count_col) - 1))
        ).drop("racks", "blocks")
        return _repartition_fixed(df, *TILE_KEY).groupBy(*TILE_KEY)

    def search(rack: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tile(rack, query_block, k, generator)

    racks_df = salted_join(index, counts_df, "dimensions").withColumn(
        "rack", col("shard") % col("racks")
    )
    tiles = replicate_to_tiles(racks_df, "block", "blocks").cogroup(
        replicate_to_tiles(
            salted_join(query_blocks, counts_df, "dimensions"), "rack", "racks"
        )
    )
    candidates_df = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def default_beam_width(num_nodes: int) -> int:
    """Return a beam width that keeps recall stable as the graph grows, even for unclustered vectors."""
    return max(MIN_BEAM_WIDTH, math.isqrt(2 * num_nodes))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int | None = None,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for ``k`` approximate nearest neighbours per query (vec_id, embedding).

    The score is the exact cosine similarity in double precision, with ties broken by smaller id. A query never
    matches its own id, and matches all rows of its dimension if there are at most ``k``. Queries are filtered as in
    :func:`build_index`. A larger ``beam_width`` trades speed for :func:`recall`; the default scales with shard size.
    """

    def make_beam_searcher(shard: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        node_ids = shard["node"].to_numpy()
        adjacency_lists = shard["edges"].combine_chunks()
        rows_by_node = np.argsort(node_ids, kind="stable")
        node_sizes = np.append(np.bincount(node_ids), 0)
        node_starts = arrays.start_offsets(node_sizes)
        degrees = adjacency_lists.value_lengths().to_numpy()
        edges = np.full((len(node_sizes) - 1, degrees.max()), len(node_sizes) - 1)
        edges[np.repeat(node_ids, degrees), arrays.ranges(0, degrees)] = (
            adjacency_lists.flatten().to_numpy()
        )
        unit_vectors = _l2_normalize(
            _to_scaled_matrix(shard)[rows_by_node[node_starts[:-1]]]
        )
        offsets = np.arange(min(k + 1, node_sizes.max()))
        width = max(beam_width or default_beam_width(len(unit_vectors)), k + 1)

        def get_candidates(query_vectors: np.ndarray) -> np.ndarray:
            # Expand each node to its first rows. Over-fetch beyond the top k nodes for rescoring in double precision.
            nodes = beam_search(unit_vectors, edges, query_vectors, width)[
                :, : 2 * k + 8, None
            ]
            candidates = np.where(
                offsets < node_sizes[nodes],
                rows_by_node.take(node_starts[nodes] + offsets, mode="clip"),
                -1,
            )
            return candidates.reshape(len(query_vectors), -1)

        return get_candidates

    return _search_top_k(index, queries, k, tile, make_beam_searcher)


def brute_force_search(
    index: DataFrame, queries: DataFrame, k: int = 5, tile: TileSize = TileSize()
) -> DataFrame:
    """Compute the ground truth for :func:`search_index` by comparing each query with every row."""

    def make_exact_searcher(shard: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        unit_vectors = _l2_normalize(_to_scaled_matrix(shard))
        return lambda query_vectors: np.argsort(
            -np.round(query_vectors @ unit_vectors.T, 12), kind="stable"
        )[:, : 2 * k + 8]

    return _search_top_k(index, queries, k, tile, make_exact_searcher)


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    flagged_df = flag_matches(
        exact_df.select("query_id", "vec_id"),
        approximate_df,
        ["query_id", "vec_id"],
        "found",
    )
    return flagged_df.agg(coalesce(avg(col("found").cast("double")), lit(1.0))).first()[
        0
    ]
