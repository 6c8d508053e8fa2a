"""Tests for the Pitman-Yor sampler against exact distributions, and for its scores against reference counts."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pressmark.llm import jobs, stirling
from pressmark.llm.draws import RandomStreams
from pressmark.llm.language_model import PitmanYor, score_texts
from pressmark.llm.seating import Restaurant
from tests.llm.support import make_dataframe
from tests.support import assert_same_rows, sort_rows, read_rows, collect_tuples

COUNT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
SINGLE_SAMPLE_MODEL = PitmanYor(burn_in=0, samples=1)


def reference_counts(rows, is_held_out):
    docs = [
        (doc_id, is_held_out(doc_id), [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in docs:
        base_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score


class ReferenceRestaurant:
    """Chinese restaurant process that tracks every table's size and adds or removes one customer at a time."""

    def __init__(self, params, parent, chance, uniform_prob=None):
        self.rules = params
        self.parent = parent
        self.chance = chance
        self.uniform = uniform_prob
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, word):
        backoff_weight = self.rules.strength + self.rules.discount * self.tables
        new_table_weight = backoff_weight * (
            self.parent.probability(word) if self.parent else self.uniform
        )
        return [
            *(size - self.rules.discount for size in self.sizes[word]),
            new_table_weight,
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (self.rules.strength + self.customers)

    def move(self, word, delta):
        sizes = [*self.sizes[word], 0]
        sizes[
            self.chance.choices(
                range(len(sizes)), self.weights(word) if delta > 0 else sizes
            )[0]
        ] += delta
        self.sizes[word], self.customers = [
            size for size in sizes if size
        ], self.customers + delta
        if len(self.sizes[word]) != len(sizes) - 1:
            self.tables += delta
            if self.parent:
                self.parent.move(word, delta)


def reference_sampled_scores(train_texts, eval_texts, model, chance):
    def get_bigrams(words):
        return list(pairwise([None, *words, None]))

    train_bigrams = [bigram for words in train_texts for bigram in get_bigrams(words)]
    parent = ReferenceRestaurant(
        model.parent, None, chance, 1 / (len({word for _, word in train_bigrams}) + 1)
    )
    contexts = defaultdict(lambda: ReferenceRestaurant(model.context, parent, chance))
    samples = []
    for sweep in range(16):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        samples.append(
            [
                [
                    contexts[context].probability(word)
                    for context, word in get_bigrams(words)
                ]
                for words in eval_texts
            ]
        )
    return np.log10(np.mean(samples[8:], axis=0)).sum(axis=1)


def test_scores_match_sequential_gibbs_sampler(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    weights = 1 / np.arange(1, 301)
    texts = [rng.choices(words, weights, k=300) for _ in range(40)]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    actual = [
        score
        for _, score in collect_tuples(
            score_texts(make_dataframe(spark, rows), col("doc_id") < 8),
            "doc_id",
            "score",
        )
    ]
    assert actual == pytest.approx(
        reference_sampled_scores(texts[8:], texts, PitmanYor(), rng), rel=0.005
    )


def test_reseating_converges_to_exact_conditional():
    restaurant = Restaurant(0.7, 2.0)
    customers = 9
    other_tables = 5
    parent_prob = 0.3

    @cache
    def seating_weight(n, k):
        if not n or not k:
            return float(n == k)
        new_table_weight = (
            restaurant.strength + restaurant.discount * (other_tables + k - 1)
        ) * parent_prob
        return new_table_weight * seating_weight(n - 1, k - 1) + (
            n - 1 - 0.7 * k
        ) * seating_weight(n - 1, k)

    exact = np.array(
        [seating_weight(customers, tables) for tables in range(customers + 1)]
    )
    tables, streams = np.ones(40_000, np.int64), RandomStreams(np.arange(40_000), 0)
    for _ in range(3):
        tables = restaurant.reseat(
            np.full(len(tables), customers),
            tables,
            tables + other_tables,
            parent_prob,
            streams,
        )
    assert np.bincount(tables, minlength=10) / len(tables) == pytest.approx(
        exact / exact.sum(), abs=0.01
    )


@pytest.mark.parametrize("customers", [2_000, 100_000, 10**9])
def test_large_stirling_numbers_match_closed_form_at_discount_one_half(customers):
    tables = np.array(
        [
            1,
            30,
            math.isqrt(customers),
            *(customers * pct // 100 for pct in (1, 20, 70)),
            customers - 1,
        ]
    )
    log_weight, next_log_weight = (
        Restaurant(0.5, 1.0).log_weight(np.full(7, customers), tables + n, 0, 0.0)
        for n in (0, 1)
    )
    ratio = (
        4
        * (customers - tables)
        / (tables * (2 * customers - tables - 1))
        * (1.0 + 0.5 * tables)
    )
    assert np.exp(next_log_weight - log_weight) == pytest.approx(ratio, rel=1e-4)


@pytest.mark.parametrize(
    "discount", [0.05, PitmanYor.parent.discount, PitmanYor.context.discount, 0.95]
)
def test_integrated_stirling_numbers_match_recurrence_for_all_table_counts(discount):
    for customers in (stirling.LOOKUP_TABLE_SIZE + 1, 3000):
        tables = np.arange(1, customers + 1)
        actual = stirling.log_coefficients(
            np.full(customers, customers), tables, discount
        )
        assert actual == pytest.approx(
            stirling.tabulated(discount, 3000)[customers, tables], abs=1e-7
        )


@pytest.mark.parametrize("shape", [0.2, 1.0, 40.0])
def test_gamma_samples_have_expected_moments_and_are_deterministic_per_key(shape):
    keys = np.arange(400_000)
    shapes = np.full(400_000, shape)
    samples = RandomStreams(keys, 1).gamma(shapes)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.03)
    assert RandomStreams(keys[::-997], 1).gamma(shapes[::-997]) == pytest.approx(
        samples[::-997]
    )
    assert abs(np.corrcoef(samples, RandomStreams(keys, 2).gamma(shapes))[0, 1]) < 0.01


def test_scores_are_independent_of_partitioning(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    weights = [1 / rank for rank in range(1, 201)]
    docs = make_dataframe(
        spark,
        [
            *((n, " ".join(rng.choices(words, weights, k=80))) for n in range(60)),
            (61, "w0 " * 3000),
        ],
    )
    held_out = col("doc_id") % 5 == 0
    single_partition = score_texts(docs.coalesce(1), held_out, SINGLE_SAMPLE_MODEL)
    repartitioned = score_texts(
        docs.repartition(7), held_out, SINGLE_SAMPLE_MODEL, 900, 600
    )
    assert_same_rows(
        collect_tuples(repartitioned, "doc_id", "score"),
        collect_tuples(single_partition, "doc_id", "score"),
    )


def test_counts_are_exact_with_many_blocks_hot_keys_and_edge_cases(spark):
    rng = random.Random(2)
    words = ["the", "The", "É", "é", "a b", "</s>", *(f"w{i}" for i in range(300))]
    rows = [
        (n, " ".join(rng.choices(words, [1 / rank for rank in range(1, 307)], k=n)))
        for n in range(80)
    ]
    rows += [
        (90, None),
        (91, ""),
        (92, " \t\n\v\f\r"),
        (None, " lone\vword "),
        rows[7],
        (95, "new"),
    ]
    rows += [(96, "the " * 9000)]
    score_docs = partial(
        score_texts,
        make_dataframe(spark, rows),
        col("doc_id") % 5 == 0,
        SINGLE_SAMPLE_MODEL,
        900,
        4000,
    )
    actual = score_docs(fan_out=3).collect()
    assert sort_rows(actual) == sort_rows(score_docs().collect())
    expected = reference_counts(
        rows, lambda doc_id: doc_id is not None and doc_id % 5 == 0
    )
    assert_same_rows(
        [tuple(row[name] for name in COUNT_COLUMNS) for row in actual], expected
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)


def test_averaged_predictions_sum_to_one_and_depend_on_word_order(spark):
    train_texts = ["a b c"] * 30 + ["a b a b", "c c", "b"] * 3
    vocab = ["a", "b", "c", "unknown"]
    eval_texts = [
        "",
        *vocab,
        *(f"{first} {second}" for first in vocab for second in vocab),
        "a b c",
        "c b a",
    ]
    rows = [*((-1, text) for text in train_texts), *enumerate(eval_texts)]
    scores = score_texts(
        make_dataframe(spark, rows), col("doc_id") >= 0, PitmanYor(burn_in=0, samples=2)
    ).where("held_out")
    probs = {
        eval_texts[doc_id]: 10**score
        for doc_id, score in collect_tuples(scores, "doc_id", "score")
    }
    assert probs["a b c"] > 50 * probs["c b a"]
    # P(y | x) P(end | y) / P(end | x) is known for all bigrams. With m[x] = 1 / P(end | x), normalised distributions
    # satisfy m = 1 + ratios @ m, so the probabilities of all possible texts sum to 1.
    ratios = np.array(
        [
            [probs[f"{first} {second}"] / probs[first] for second in vocab]
            for first in vocab
        ]
    )
    inverse_end_probs = np.linalg.solve(np.eye(4) - ratios, np.ones(4))
    assert probs[""] + inverse_end_probs @ [
        probs[first] for first in vocab
    ] == pytest.approx(1, abs=1e-9)


def test_empty_training_set_gives_every_token_probability_one(spark):
    scores = score_texts(
        make_dataframe(spark, [(1, "a b")]), lit(True), SINGLE_SAMPLE_MODEL
    )
    assert collect_tuples(scores) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert not score_texts(
        make_dataframe(spark, []), lit(False), SINGLE_SAMPLE_MODEL
    ).collect()


def test_job_matches_reference_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, small
):
    actual = jobs.score_perplexity(spark, small).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small, "documents")]
    expected = reference_counts(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(
        [tuple(row[name] for name in COUNT_COLUMNS) for row in actual], expected
    )
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )
