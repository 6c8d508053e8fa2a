"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pressmark.llm import jobs, pruned_graph
from pressmark.llm.neighbours import (
    TileSize,
    default_beam_width,
    build_index,
    recall,
    brute_force_search,
    search_index,
)
from pressmark.llm.pruned_graph import GraphConfig, robust_prune
from tests.llm.support import make_dataframe
from tests.support import assert_same_rows, read_rows, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, query_stride, k=5):
    ids, vectors = (np.array(column) for column in zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    for query_idx in np.flatnonzero(ids % query_stride == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1) / (norms[query_idx] * norms)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        yield from (
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        )


def test_pruning_keeps_one_edge_per_direction():
    angles = np.array([0, 0.1, 0.12, 0.15, -0.3])
    padded = np.vstack(
        [np.column_stack([np.cos(angles), np.sin(angles)]), [0, 0]]
    ).astype(np.float32)
    edges = robust_prune(
        padded, np.array([0]), np.array([[3, 2, 1, 4, 0, 5, 1]]), GraphConfig(degree=3)
    )
    assert edges.tolist() == [[1, 4, 5]]


def test_search_visits_under_ten_percent_of_large_clustered_shard(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.choice(rng.normal(size=(100, 64)), 16_200) + rng.normal(
        0, 0.5, (16_200, 64)
    )
    queries, unit_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [200]
    )
    edges = pruned_graph.build_graph(unit_vectors, GraphConfig())
    original_distances = pruned_graph._distances
    comparison_counts = []

    def spy_on_distances(padded, origins, nodes):
        comparison_counts.append(np.count_nonzero(nodes < len(unit_vectors)))
        return original_distances(padded, origins, nodes)

    monkeypatch.setattr(pruned_graph, "_distances", spy_on_distances)
    approximate = pruned_graph.beam_search(
        unit_vectors, edges, queries, default_beam_width(len(unit_vectors))
    )[:, :5]
    exact = np.argpartition(-queries @ unit_vectors.T, 5)[:, :5]
    assert (approximate[:, None] == exact[:, :, None]).any(axis=2).mean() > 0.95
    assert (
        sum(comparison_counts) / len(queries)
        + pruned_graph.landmark_count(len(unit_vectors))
        < len(unit_vectors) / 10
    )


def test_shard_size_scales_with_input_and_maintains_recall_on_unclustered_data(spark):
    vectors = np.random.default_rng(4).normal(size=(16_000, 32))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    index_df = build_index(vectors_df)
    queries_df = vectors_df.where("vec_id % 100 = 0")
    assert min(size for _, size in index_df.groupBy("shard").count().collect()) > 3500
    assert (
        recall(
            search_index(index_df, queries_df), brute_force_search(index_df, queries_df)
        )
        > 0.95
    )


def test_sharded_tiled_search_maintains_recall_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1:900:3] = vectors[1] + rng.normal(0, 0.02, (300, 24))
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_size=1000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    exact_df = brute_force_search(index_df, queries_df)
    assert_same_rows(collect_tuples(exact_df), brute_force(rows, 20))
    assert (
        recall(search_index(index_df, queries_df, tile=TileSize(queries=60)), exact_df)
        > 0.97
    )


def test_single_and_multi_shard_tiles_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_size=4)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    for tile in (TileSize(shards=1), TileSize(shards=50, queries=7)):
        assert_same_rows(
            collect_tuples(search_index(index_df, queries_df, tile=tile)),
            brute_force(rows, 20),
        )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 2.0]),
        (2, [0.0, 1e300]),
        (1, [-1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (20, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = make_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_tuples(result_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, -1.0),
    ]
    assert not search_index(
        build_index(make_dataframe(spark, [], VECTORS_SCHEMA)), vectors_df
    ).collect()


def test_job_meets_recall_target_with_exact_scores(spark, medium):
    result_df = jobs.nearest_neighbours(spark, medium)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in result_df.collect()
    }
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(medium, "embeddings")
    ]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(rows, 50)
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.95 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )
