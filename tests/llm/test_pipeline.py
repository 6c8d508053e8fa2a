"""Test the corpus pipeline stages in order, using documents crafted to exercise each stage."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

import corpus_pipeline
from pressmark.scratch import materialize
from tests.llm.support import make_dataframe, prose
from tests.support import read_rows, scratch_tables, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_removes_expected_documents(spark, medium):
    rng = random.Random(10)
    long_text = prose(rng, 2000)
    passage = prose(rng, 60)
    prefix = prose(rng, 30)
    benchmark_text = read_rows(medium, "benchmark")[0]["text"]
    # The insults are synthetic and use words that the sample corpus labels as toxic.
    texts = {
        1: long_text,
        2: f"{prefix} you stupid idiot",
        3: long_text + " end",
        4: f"[{passage}]",
        5: f"{prefix}({passage})",
    }
    texts |= {
        6: f"{prose(rng, 20)} {benchmark_text}",
        7: None,
        8: "",
        None: prose(rng, 40),
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    docs_df, ids_after_stage = (
        make_dataframe(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        [],
    )
    *filter_stages, (_, sampling_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, medium))
        assert docs_df.dtypes == input_df.dtypes
        ids_after_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
        )
    assert ids_after_stage == [
        [None, 1, 1, 3, 4, 5, 6, 7, 8],
        *[[None, 1, 4, 5, 6, 7]] * 2,
        [None, 1, 4, 5, 7],
    ]
    expected_texts = texts | {5: f"{prefix}()"}
    assert all(
        (row.text, row.n_chars)
        == (expected_texts[row.doc_id], row.text and len(row.text))
        for row in docs_df.collect()
    )
    assert set(collect_tuples(sampling_stage(spark, docs_df, medium), "doc_id")) <= set(
        collect_tuples(docs_df, "doc_id")
    )


def test_mix_samples_half_of_tokens_and_upweights_smaller_source(spark, tiny):
    rows = [
        (doc_id, "a b c", "en", "web" if doc_id % 4 else "books", 5)
        for doc_id in range(4000)
    ]
    sampled_df = corpus_pipeline.draw_mix(
        spark, make_dataframe(spark, rows, DOCUMENTS_SCHEMA), tiny
    )
    source_stats = collect_tuples(
        sampled_df.groupBy("source").agg(avg("probability"), count("*"))
    )
    expected_books = 2000 / (1 + 3**0.5)
    assert [row[1] for row in source_stats] == pytest.approx(
        [expected_books / 1000, (2000 - expected_books) / 3000]
    )
    assert [row[2] for row in source_stats] == pytest.approx(
        [expected_books, 2000 - expected_books], rel=0.07
    )


def test_every_stage_handles_empty_input(spark, tiny):
    for _, stage in corpus_pipeline.STAGES:
        assert not stage(
            spark, make_dataframe(spark, [], DOCUMENTS_SCHEMA), tiny
        ).collect()


def test_end_to_end_run_samples_distinct_documents(spark, tiny):
    aggregations = [
        count("*"),
        count_distinct("text"),
        F.min("probability"),
        F.max("probability"),
    ]
    tables_before = scratch_tables(spark)
    n_sampled, n_distinct, min_probability, max_probability = (
        corpus_pipeline.run(spark, tiny).agg(*aggregations).first()
    )
    assert (
        30 < n_sampled == n_distinct < 150
        and 0 < min_probability <= max_probability <= 1
    )
    assert len(scratch_tables(spark) - tables_before) == 1
