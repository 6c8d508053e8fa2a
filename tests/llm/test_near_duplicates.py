"""Test fuzzy keys, SimHash fingerprints and near-duplicate clustering against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pressmark.llm import golay, jobs
from pressmark.llm.near_duplicates import (
    cluster_fingerprints,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from pressmark.session import settings
from tests.llm.support import make_dataframe, prose
from tests.support import sort_rows, read_rows, collect_tuples


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, 42).intdigest() for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(rows):
    """Return (doc_id, fingerprint, minimum ID in the connected component), using BFS in ascending ID order."""
    unvisited, cluster_ids = {value for _, value in rows}, {}
    for doc_id, start in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        frontier = unvisited & {start}
        while frontier:
            unvisited -= frontier
            cluster_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                value
                for value in unvisited
                if any((value ^ node).bit_count() <= 4 for node in frontier)
            }
    return sort_rows((doc_id, value, cluster_ids[value]) for doc_id, value in rows)


def collect_unsigned_fingerprints(df):
    return sort_rows(
        (doc_id, value % 2**64, cluster_id)
        for doc_id, value, cluster_id in df.collect()
    )


def test_golay_code_is_perfect_and_words_have_one_or_six_nearby_codewords():
    assert len(set(golay.ERROR_PATTERNS)) == 2**11
    codewords = golay.nearby_codewords(
        np.random.default_rng(0).integers(2**23, size=5000)
    )
    assert set((codewords != golay.NO_CODEWORD).sum(axis=1)) == {1, 6}


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = random.Random(0)
    flipped_bits = [
        *combinations(range(64), 2),
        *(rng.sample(range(64), n_bits) for n_bits in [1, 3, 4, 4, 4] * 4000),
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    ).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(masks))
    (keys, indices), (other_keys, other_indices) = golay.fuzzy_keys(
        fingerprints
    ), golay.fuzzy_keys(fingerprints ^ masks)
    shared_keys = np.intersect1d(
        indices << 40 | keys, other_indices << 40 | other_keys, assume_unique=True
    )
    assert len(set(shared_keys >> 40)) == len(fingerprints)


def test_tiled_clustering_matches_brute_force_on_chains_and_dense_cluster(spark):
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    fingerprints = [rng.getrandbits(64)]
    for step in range(200):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 5 if step % 40 == 39 else 4)
        )
    fingerprints += [
        flip_random_bits(centre, rng.randint(0, 6)) for _ in range(300)
    ] + [centre] * 250
    rows = list(zip(rng.sample(range(5000), len(fingerprints)), fingerprints))
    signed = [(doc_id, value - (value >> 63 << 64)) for doc_id, value in rows]
    signed = make_dataframe(spark, signed, "doc_id long, fingerprint long")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_unsigned_fingerprints(
            cluster_fingerprints(signed, tile_size=16)
        ) == reference_groups(rows)


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    text = prose(random.Random(4), 3000)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (6, "Two  WORDS"),
    ]
    rows += [
        (7, "two words"),
        (8, "É"),
        (8, "é"),
        (None, "no id at all here"),
        (10, "a " * 70_000 + "b " * 70_004),
    ]
    docs_df = make_dataframe(spark, rows)
    expected = reference_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert collect_unsigned_fingerprints(cluster_near_duplicates(docs_df)) == expected
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "mark") == [
        (doc_id, "extra") for doc_id in (None, 1, 5, 6, 8, 8, 10)
    ]


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert not cluster_near_duplicates(make_dataframe(spark, [])).collect()
    with pytest.raises(ValueError, match="max_distance"):
        remove_near_duplicates(make_dataframe(spark, []), max_distance=5)


def test_job_matches_brute_force(spark, tiny):
    rows = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_rows(tiny, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_groups(rows)
    ]
    assert collect_tuples(jobs.group_near_duplicates(spark, tiny)) == expected
