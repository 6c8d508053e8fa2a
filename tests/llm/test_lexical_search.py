"""Tests for the length-stratified index against exhaustive BM25 scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pressmark.errors import NoCompleteVersionError
from pressmark.llm import jobs, strata
from pressmark.llm.lexical_search import LexicalIndex
from pressmark.llm.plain_sql import RANKED_DOCUMENTS
from pressmark.session import settings
from tests.llm.support import assert_matches_corpus_sql, make_dataframe, prose
from tests.support import sort_rows, collect_tuples

QUERIES_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(
    docs: list[tuple],
    queries: list[tuple],
    k: int = 10,
    b: int = 75,
    saturation: int = 8,
) -> list[tuple]:
    doc_terms = [
        (doc_id, tf)
        for doc_id, text in docs
        if doc_id is not None and (tf := count_terms(text))
    ]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_terms)

    def score(query: Counter, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * len(doc_terms) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query & tf
        }
        return sum(
            query[t] * w * (10**9 * tf[t] // (1000 * tf[t] + saturation * length_norm))
            for t, w in idf.items()
        )

    results = []
    for item_id in {item_id for item_id, _ in queries}:
        query = sum(
            (count_terms(text) for key, text in set(queries) if key == item_id),
            Counter(),
        )
        top_k = sorted((-score(query, tf), doc_id) for doc_id, tf in doc_terms)[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sort_rows(results)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    docs = [
        (doc_id, prose(rng, int(rng.lognormvariate(3, 1))))
        for doc_id in rng.sample(range(-50, 900), 400)
    ]
    docs += [(doc_id, "Same old, same OLD story") for doc_id in range(1200, 1000, -1)]
    docs += [
        (2000, None),
        (2001, ""),
        (2002, "?! \x00_"),
        (None, "story"),
        (2003, "É é x a_b R2D2 \U0001f600"),
    ]
    docs += [
        (2004, "twin"),
        (2004, "twin"),
        (2004, "other twin"),
        (2005, "ba " * 300_000 + "needle"),
    ]
    queries = [(item_id, prose(rng, rng.randint(1, 25))) for item_id in range(30)]
    queries += [
        (40, "old story old"),
        (41, None),
        (42, ""),
        (43, "unheard"),
        (44, "É r2d2,B"),
        (45, "NEEDLE"),
    ]
    queries += [
        (46, "twin"),
        (46, "twin"),
        (46, "other"),
        (None, "\U0001f600 é x"),
        (47, "ba ce " * 50_000),
    ]
    return docs, queries


def test_search_matches_hand_computed_example(spark, tmp_path):
    index = LexicalIndex(spark, tmp_path).build(
        make_dataframe(spark, [(1, "Oak, oak; elm."), (2, "elm"), (3, "...")])
    )
    # The length norms are 137 and 62, and the IDF weights are 693 for "oak" and 182 for "elm".
    assert collect_tuples(
        index.search(make_dataframe(spark, [(7, "oak ELM elm")], QUERIES_SCHEMA))
    ) == [
        (7, 1, 1, 693 * 645_994 + 2 * 182 * 477_099),
        (7, 2, 2, 2 * 182 * 668_449),
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms", "broadcast_bytes"),
    [(2**24, 10**5, "10m"), (9000, 90, "-1")],
)
def test_ranking_matches_reference_on_edge_cases(
    spark, tmp_path, corpus, shard_bytes, block_terms, broadcast_bytes
):
    docs, queries = corpus
    LexicalIndex(spark, tmp_path).build(
        make_dataframe(spark, docs), shard_bytes=shard_bytes
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        results = LexicalIndex(spark, tmp_path).search(
            make_dataframe(spark, queries, QUERIES_SCHEMA), block_terms=block_terms
        )
        assert collect_tuples(results) == reference_search(docs, queries)


def test_ranking_matches_reference_with_custom_parameters(spark, tmp_path, corpus):
    docs, queries = corpus
    index = LexicalIndex(spark, tmp_path).build(
        make_dataframe(spark, docs), length_weight=40
    )
    assert collect_tuples(
        index.search(make_dataframe(spark, queries, QUERIES_SCHEMA), 3, 12)
    ) == reference_search(docs, queries, 3, 40, 12)


def test_postings_are_sorted_by_stratum_and_frequency_and_bounds_prune_strata(corpus):
    doc_ids = np.arange(400)
    texts = pa.array([text for _, text in corpus[0][:400]])
    postings = pa.Table.from_batches(
        [strata.build_shard_postings(doc_ids, texts, strata.count_terms(texts), 75)]
    )
    for row in postings.to_pylist():
        runs = [(stratum, -tf) for stratum, tf in zip(row["stratum"], row["tf"])]
        assert runs == sorted(set(runs)) and sum(row["size"]) == row["df"] == len(
            set(row["docs"])
        )
    shard = strata.Shard(postings, 8)
    term_ids = {term.encode(): i for i, term in enumerate(postings["term"].to_pylist())}
    queries = [
        np.array([term_ids[term] for term in count_terms(text)], int)
        for text in texts.to_pylist()[:50]
    ]
    for terms in queries:
        shard.search(
            terms,
            (1000 * np.log(400 / postings["df"].to_numpy()[terms])).astype(int),
            3,
        )
    assert 0 < shard.n_visits < 0.5 * len(queries) * shard.n_strata


def test_missing_index_raises_and_empty_inputs_return_no_rows(spark, tmp_path):
    index = LexicalIndex(spark, tmp_path)
    query = make_dataframe(spark, [(1, "oak")], QUERIES_SCHEMA)
    with pytest.raises(NoCompleteVersionError):
        index.search(query)
    assert collect_tuples(index.build(make_dataframe(spark, [])).search(query)) == []
    assert (
        collect_tuples(
            index.build(make_dataframe(spark, [(1, None), (2, "")])).search(query)
        )
        == []
    )
    assert (
        collect_tuples(
            index.build(make_dataframe(spark, [(1, "oak")])).search(
                make_dataframe(spark, [], QUERIES_SCHEMA)
            )
        )
        == []
    )


def test_job_matches_reference_sql(spark, small):
    assert_matches_corpus_sql(
        jobs.rank_documents(spark, small), small, RANKED_DOCUMENTS
    )
