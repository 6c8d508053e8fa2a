"""Clusters near-duplicate documents by SimHash fingerprint, using Golay-code blocking keys to find candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pressmark.functions.columns import ColumnOrName
from pressmark.llm import golay
from pressmark.llm.arrays import is_run_start
from pressmark.operators.components import connected_components, min_component_labels
from pressmark.operators.joins import lookup, materialize_side, salted_join
from pressmark.scratch import materialize

SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1
# Sample one in this many fingerprints to detect hot keys. This only affects how comparisons are distributed.
PROBE_SAMPLE_INTERVAL = 64


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles as eight little-endian bytes. Ties give 0."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return np.packbits(2 * bit_counts > n_hashes).tobytes()


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words is treated
    as a single shingle. Returns zero for null text or text without words.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(fingerprint_batch, "bigint")(text)


def _add_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, indices = golay.fuzzy_keys(values)
            yield pa.record_batch({"key": keys, "fingerprint": values[indices]})

    return fingerprints.mapInArrow(add_keys, "key bigint, fingerprint bigint")


def _assign_tiles(fingerprints: DataFrame, tile_size: int) -> DataFrame:
    """Return (tile, fingerprint) rows such that any two fingerprints sharing a blocking key also share a tile.

    To handle skew, a hot key's fingerprints are hashed into buckets, and each pair of buckets gets its own tile.
    """
    sample_interval = min(PROBE_SAMPLE_INTERVAL, max(1, tile_size // 16))
    sample = _add_blocking_keys(
        fingerprints.where(pmod(F.hash("fingerprint"), lit(sample_interval)) == 0)
    )
    bucket_counts = sample.groupBy("key").agg(
        ceil(count("*") * sample_interval * 2 / tile_size).alias("parts")
    )
    hot_keys, is_small = materialize_side(bucket_counts.where("parts > 2"))
    keyed = lookup(
        _add_blocking_keys(fingerprints),
        broadcast(hot_keys) if is_small else hot_keys,
        "key",
    )

    n_buckets = coalesce("parts", lit(2))
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    replicated = keyed.withColumn("step", explode(sequence(lit(1), n_buckets - 1)))
    other_bucket = (bucket + col("step")) % n_buckets
    return replicated.select(
        xxhash64(
            "key", least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("tile"),
        "fingerprint",
    )


def _spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare pairs within each tile and link each fingerprint to its component's minimum. Input must be sorted by tile."""
    bits = fingerprints.view(np.uint64)
    distinct, node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct))
    left, offset = np.arange(len(tiles) - 1), 1
    while len(left := left[tiles[left] == tiles[left + offset]]):
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        left_roots = root[node[matches]]
        right_roots = root[node[matches + offset]]
        if (left_roots != right_roots).any():
            root = min_component_labels(len(root), left_roots, right_roots)[root]
        offset += 1
        left = left[: np.searchsorted(left, len(tiles) - offset)]
    is_non_root = distinct != distinct[root]
    return pa.record_batch(
        {"source": distinct[is_non_root], "target": distinct[root[is_non_root]]}
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges from rows sorted by tile, buffering each batch's last tile until it is complete."""
    tiles = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        tiles = np.append(tiles, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        is_tile_start = is_run_start(tiles)
        is_candidate = ~(is_tile_start & np.append(is_tile_start[1:], False))
        tiles = tiles[is_candidate]
        fingerprints = fingerprints[is_candidate]
        if len(tiles) >= at_once:
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield _spanning_edges(
                tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
            )
            tiles = tiles[last_tile_start:]
            fingerprints = fingerprints[last_tile_start:]
    yield _spanning_edges(tiles, fingerprints, max_distance)


def _find_representatives(
    df: DataFrame, sort_key: Column, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (fingerprint, leader), mapping each distinct fingerprint to the minimum ``sort_key`` in its component."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    spark = df.sparkSession
    distinct_fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    # Each fingerprint expands to about a hundred rows, so the stored size underestimates the partitions needed.
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    tiles = (
        _assign_tiles(repartitioned, tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    verify = partial(
        _verify_candidates, max_distance=max_distance, at_once=32 * tile_size
    )
    # Materialize first, or the next Python step would run in the same tasks and double each executor's Python workers.
    edges = materialize(tiles.mapInArrow(verify, "source bigint, target bigint"))
    components = connected_components(edges).toDF("fingerprint", "group")
    clustered = lookup(distinct_fingerprints, components, "fingerprint").withColumn(
        "group", coalesce("group", "fingerprint")
    )
    clustered = materialize(clustered)
    representatives = clustered.groupBy("group").agg(F.min("first").alias("leader"))
    return salted_join(clustered, representatives, "group").select(
        "fingerprint", "leader"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 4096
) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component, to (doc_id, fingerprint) rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, and no such pair is missed. Fingerprints are
    deduplicated before comparison, all-pairs comparisons are limited to about ``tile_size`` fingerprints at a time,
    and each task emits only a spanning forest of the edges.
    """
    df = materialize(fingerprints.select("doc_id", "fingerprint"))
    representatives = _find_representatives(df, col("doc_id"), max_distance, tile_size)
    return salted_join(df, representatives, "fingerprint").withColumnRenamed(
        "leader", "component_id"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per row, using :func:`fingerprint` and :func:`cluster_fingerprints`.

    Null and empty texts have fingerprint zero, so they fall into one cluster. Texts are never truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the cluster is null. Other columns
    are ignored, and empty input gives empty output.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each :func:`cluster_near_duplicates` cluster.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    row_hash = xxhash64("doc_id", "text", isnull("text")).alias("mark")
    fingerprints = docs.select(
        "doc_id", row_hash, fingerprint("text", shingle_words).alias("fingerprint")
    )
    representatives = _find_representatives(
        fingerprints,
        struct(isnull("doc_id"), "doc_id", "mark"),
        max_distance,
        tile_size,
    )
    # Spark also applies the one-row-per-hash limit before the shuffle, so duplicate rows don't cause skew.
    row_number = F.row_number().over(Window.partitionBy("mark").orderBy("row.doc_id"))
    deduplicated = (
        docs.select(struct("*").alias("row"), row_hash)
        .withColumn("turn", row_number)
        .where("turn = 1")
    )
    return deduplicated.join(
        representatives.select("leader.mark").distinct(), "mark", "left_semi"
    ).select("row.*")
