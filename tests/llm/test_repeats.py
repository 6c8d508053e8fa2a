"""Test suffix array construction and substring deduplication against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressmark.llm import jobs
from pressmark.llm.repeats import (
    remove_duplicate_spans,
    remaining_bytes,
    deduplicate_substrings,
)
from pressmark.llm.suffix_array import lcp_array, merge_and_deduplicate, suffix_array
from tests.llm.support import make_dataframe, prose
from tests.support import sort_rows, read_rows, collect_tuples

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20]), min_size=1, max_size=60
).map(b"".join)


def brute_force(rows, length):
    """Yield (doc_id, byte count, removed spans, remaining bytes) for each row."""
    texts = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, _, text in sorted(texts, key=lambda row: -row[0]):
        min_rank_by_substring.update(
            dict.fromkeys(
                (text[i : i + length] for i in range(len(text) - length + 1)), rank
            )
        )
    for rank, doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if min_rank_by_substring[text[i : i + length]] < rank:
                duplicate_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), list(map(tuple, spans)), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result_rows = (
        remove_duplicate_spans(make_dataframe(spark, rows), length, **kwargs)
        .select("doc_id", "n_bytes", "spans", remaining_bytes())
        .collect()
    )
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(remaining))
        for doc_id, n_bytes, spans, remaining in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, length))


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp_lengths = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(order, order[1:])
    ]
    assert lcp_array(np.frombuffer(text, np.uint8), order, limit).tolist() == [
        0,
        *np.minimum(lcp_lengths, limit),
    ]


def test_merge_keeps_all_occurrences_from_lowest_doc_id():
    strings = np.array(
        [b"aa", b"aa", b"b\0", b"aa", b"aa", b"cc", b"aa", b"b\0", b"cc"], "S2"
    )
    merged = merge_and_deduplicate(
        strings, np.array([5, 5, 1, 2, 2, 7, 3, 4, 7]), np.arange(9).reshape(3, 3)
    )
    assert sorted(merged) == [2, 3, 4, 5, 8]
    assert strings[merged].tolist() == sorted(strings[merged].tolist())


@pytest.mark.parametrize(("length", "fan_out"), [(3, 3), (50, 2), (50, 1024)])
def test_edge_cases_across_many_small_shards_match_brute_force(spark, length, fan_out):
    rng = random.Random(length)
    passages = [prose(rng, rng.randint(5, 30)) for _ in range(12)] + [
        "x" * 49,
        "y" * 50,
        "\0" * 70,
        "ab" * 60,
    ]
    rows = [
        (
            doc_id,
            "".join(
                prose(rng, 6) + rng.choice(passages) for _ in range(rng.randint(0, 4))
            ),
        )
        for doc_id in rng.sample(range(-50, 500), 120)
    ]
    rows += [
        (600, None),
        (601, ""),
        (None, passages[0] * 3),
        (None, passages[0] * 3),
        rows[0],
        (-99, "z" * 200),
    ]
    rows += [(700, "p" * 25), (701, "q" * 25), (702, "p" * 25 + "q" * 25)] + [
        (800 + n, rows[1][1]) for n in range(60)
    ]
    rows += [(900, "z" * 3000), (901, "spam " * 400), (-98, "spam " * 300)]
    assert_matches_brute_force(
        spark, rows, length, shard_bytes=1500, entries_per_task=2000, fan_out=fan_out
    )


def test_deduplicates_text_spanning_multiple_suffix_arrays(spark):
    text = prose(random.Random(1), 250_000)
    result_df = remove_duplicate_spans(
        make_dataframe(spark, [(1, text), (2, "[" + text + "]")])
    )
    assert collect_tuples(result_df.select("doc_id", remaining_bytes())) == [
        (1, text.encode()),
        (2, b"[]"),
    ]


def test_deduplication_preserves_schema_and_utf8_boundaries(spark):
    shared_text = "s" * 60
    docs_df = make_dataframe(
        spark,
        [
            (1, shared_text + "é"),
            (2, "left " + shared_text + "è right"),
            (3, shared_text),
            (4, None),
            (5, ""),
        ],
    )
    result_df = deduplicate_substrings(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(1, shared_text + "é"), (2, "left  right"), (4, None), (5, "")]
    assert collect_tuples(result_df, "doc_id", "text", "others") == [
        (*row, "extra") for row in expected
    ]
    assert not deduplicate_substrings(make_dataframe(spark, [])).collect()


def test_job_matches_brute_force(spark, tiny):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(tiny, "documents")]
    assert collect_tuples(jobs.measure_repeats(spark, tiny)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in brute_force(rows, 50)
    )
