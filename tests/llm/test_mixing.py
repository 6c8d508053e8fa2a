"""Tests for raking (iterative proportional fitting) against its invariants and a reference implementation."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pressmark.llm.mixing import mix_documents, mix_to_targets, tempered_shares
from pressmark.session import settings
from tests.llm.support import make_dataframe
from tests.support import physical_plan, collect_tuples

DOCS_SCHEMA = "doc_id bigint, source string, lang string, topic int, n_tokens bigint"
TARGETS = {
    "source": {"a": 1, "b": 1, None: 2},
    "lang": {"en": 3, "de": 2},
    "topic": {"0": 1, "1": 1},
}


def test_probabilities_match_reference_raking_and_sample_meets_targets(spark):
    rng = random.Random(6)
    sources = ["a", "b", "c", None]
    languages = ["en", "de"]
    classes = zip(
        rng.choices(sources, [5, 2, 2, 1], k=20_000),
        rng.choices(languages, [3, 1], k=20_000),
    )
    rows = [
        (n, source, lang, n % 3 // 2, rng.randint(1, 99))
        for n, (source, lang) in enumerate(classes)
    ]
    cell_index = tuple(
        np.array(
            [
                (min(sources.index(row[1]), 2), languages.index(row[2]), row[3])
                for row in rows
            ]
        ).T
    )
    tokens = np.array([row[4] for row in rows])
    cell_totals = np.zeros((3, 2, 2))
    np.add.at(cell_totals, cell_index, tokens)
    shares = [
        np.array([*weights.values()]) / sum(weights.values())
        for weights in TARGETS.values()
    ]
    raked = cell_totals.copy()
    for axis in [0, 1, 2] * 50:
        view = np.moveaxis(raked, axis, -1)
        view *= 0.2 * tokens.sum() * shares[axis] / view.sum(axis=(0, 1))

    mixed = mix_to_targets(
        make_dataframe(spark, rows, DOCS_SCHEMA), TARGETS, fraction=0.2
    )
    _, probability, selected = np.array(
        collect_tuples(mixed, "doc_id", "probability", "selected")
    ).T
    assert probability == pytest.approx((raked / cell_totals)[cell_index], rel=1e-3)
    for classes, target in zip(cell_index, shares):
        assert np.bincount(classes, tokens * selected) / (
            0.2 * tokens.sum()
        ) == pytest.approx(target, abs=0.03)
    assert not re.search("Python|Arrow|Cartesian", physical_plan(mixed))


def test_rare_class_is_fully_sampled_and_edge_case_rows_are_preserved(spark, caplog):
    rows = [
        (1, "a", None, None, 10),
        (2, "b", None, None, 990),
        (3, "c", None, None, 0),
        (None, "a", None, None, None),
    ]
    docs = make_dataframe(
        spark, [*rows, (4, "a", None, None, -5), rows[3]], DOCS_SCHEMA
    ).withColumnRenamed("draw", "probability")
    mixed = mix_to_targets(docs, {"source": {"a": 1, "b": 1}})
    actual = collect_tuples(mixed, "doc_id", "probability")
    assert actual == [
        (None, 1),
        (None, 1),
        (1, 1),
        (2, pytest.approx(250 / 990)),
        (3, 0),
        (4, 1),
    ]
    assert mixed.columns.count("probability") == 1 and "class_0" in mixed.columns
    assert "cannot meet" in caplog.text


def test_tempered_shares_cover_every_value_and_respect_max_boost(spark):
    sizes = {"a": 100, "b": 25, "c": 4, "": 4, None: 1}
    docs = make_dataframe(
        spark,
        [(0, source, None, None, size) for source, size in sizes.items()],
        DOCS_SCHEMA,
    )
    uncapped, capped = (
        dict(collect_tuples(tempered_shares(docs, "source", max_boost=boost)))
        for boost in (9, 2)
    )
    assert uncapped == pytest.approx(
        {"a": 10 / 20, "b": 5 / 20, "c": 2 / 20, "": 2 / 20, None: 1 / 20}
    )
    assert capped == pytest.approx(
        {"a": 232 / 402, "b": 116 / 402, "c": 8 / 134, "": 8 / 134, None: 2 / 134}
    )


def test_each_long_tail_source_is_sampled_at_its_target_share(spark):
    sizes = 20_000 // np.arange(1, 5001)
    shares = np.zeros(len(sizes))
    remaining_share = 1.0
    for rank in reversed(range(len(sizes))):
        tempered_share = (
            remaining_share * sizes[rank] ** 0.5 / np.sqrt(sizes[: rank + 1]).sum()
        )
        shares[rank] = min(tempered_share, 1.5 * sizes[rank] / sizes.sum())
        remaining_share -= shares[rank]

    rows = [
        (rank, "w " * size, f"source {rank}", "en")
        for rank, size in enumerate(sizes.tolist())
    ]
    docs = make_dataframe(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    _, probability = np.array(
        collect_tuples(mix_documents(docs, docs.columns), "doc_id", "probability")
    ).T
    assert probability[1000:] == pytest.approx(0.75)
    assert probability == pytest.approx(0.5 * shares * sizes.sum() / sizes)


def test_raking_gives_same_probabilities_with_and_without_broadcast(spark):
    rng = random.Random(7)
    sources = [None, "", *map(str, range(1500))]
    rows = [
        (n, rng.choice(sources), rng.choice(["en", "de"]), 0, rng.randint(1, 99))
        for n in range(6000)
    ]
    docs = make_dataframe(spark, rows, DOCS_SCHEMA)
    targets = {"source": tempered_shares(docs, "source"), "lang": TARGETS["lang"]}
    broadcast_probs = dict(
        collect_tuples(
            mix_to_targets(docs, targets, fraction=0.2), "doc_id", "probability"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_probs = dict(
            collect_tuples(
                mix_to_targets(docs, targets, fraction=0.2), "doc_id", "probability"
            )
        )
    assert shuffle_probs == pytest.approx(broadcast_probs)

    source_shares = Counter()
    token_budget = 0.2 * sum(row[4] for row in rows)
    for doc_id, source, *_, n_tokens in rows:
        source_shares[source] += n_tokens * shuffle_probs[doc_id] / token_budget
    assert dict(source_shares) == pytest.approx(
        dict(collect_tuples(targets["source"])), rel=1e-3
    )


def test_adds_token_count_and_topic_to_raw_documents(spark):
    schema = "doc_id bigint, text string, source string, lang string"
    texts = [None, "", "Photosynthesis is fun", "a photosynthesis", "w " * 100_000]
    docs = make_dataframe(
        spark, [(doc_id, text, None, "en") for doc_id, text in enumerate(texts)], schema
    )
    _, token_counts, topics = zip(
        *collect_tuples(
            mix_documents(docs, docs.columns), "doc_id", "n_tokens", "topic"
        )
    )
    assert token_counts == (0, 0, 3, 2, 100_000)
    assert topics[2] is not None and topics == (None, None, topics[2], topics[2], None)
    assert not mix_documents(make_dataframe(spark, [], schema), docs.columns).collect()
