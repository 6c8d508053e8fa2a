"""Test toxicity scoring against an unbatched reference implementation, along with sampling and training."""

import math
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pressmark.llm import arrays, jobs, recurrent, toxicity, warm_up
from pressmark.llm.corpus import sample_by_class
from pressmark.llm.toxicity import ToxicityConfig, ToxicityModel, fit_toxicity
from tests.llm.support import make_dataframe, prose
from tests.support import evaluate, read_rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, label int"
SMALL_SHAPE = ToxicityConfig(window=6, stride=4, embedding=2, hidden=3, table_rows=1000)


def random_model():
    rng = np.random.default_rng(4)
    weights = recurrent.initial_weights(
        2 * SMALL_SHAPE.embedding, SMALL_SHAPE.hidden, 5, rng
    )
    weights["embeddings"] = np.zeros((SMALL_SHAPE.table_rows, SMALL_SHAPE.embedding))
    return ToxicityModel(
        SMALL_SHAPE,
        {
            name: np.float32(rng.normal(0, 0.5, param.shape))
            for name, param in weights.items()
        },
    )


def logistic(value):
    return 1 / (1 + np.exp(-value))


def reference_vector(embeddings, word):
    def hash_to_bucket(key):
        mixed = key * int(arrays.HASH_MULTIPLIER) % 2**64
        return (
            (mixed ^ mixed >> 32) * int(arrays.HASH_MULTIPLIER) % 2**64 >> 33
        ) * len(embeddings) >> 31

    normalized = (" " + re.sub(r"[\W_]+", " ", word.lower()).strip() + " ").encode()
    ngrams = (
        normalized[start : start + width]
        for width in range(4, 9)
        for start in range(len(normalized) - width + 1)
    )
    buckets = list(
        {hash_to_bucket(int.from_bytes(ngram, "little")) for ngram in ngrams}
    )
    word_embedding = embeddings[
        hash_to_bucket(xxhash.xxh3_64_intdigest(normalized[1:-1]))
    ]
    return np.append(
        word_embedding,
        embeddings[buckets].sum(axis=0) / math.sqrt(1 + (len(buckets) - 1) / 64),
    )


def reference_states(weights, direction, vectors):
    state = np.zeros(SMALL_SHAPE.hidden)
    for vector in vectors:
        input_proj = np.split(
            weights["input"][direction] @ vector + weights["bias"][direction, :, 0], 3
        )
        hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
        update_gate = logistic(input_proj[0] + hidden_proj[0])
        reset_gate = logistic(input_proj[1] + hidden_proj[1])
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        yield state


def reference_score(weights, text):
    vectors = [
        reference_vector(weights["embeddings"], word) for word in (text or "").split()
    ]
    scores = [0.0]
    for start in range(0, len(vectors), SMALL_SHAPE.stride):
        window = (
            vectors[start:] + [np.zeros(2 * SMALL_SHAPE.embedding)] * SMALL_SHAPE.window
        )[: SMALL_SHAPE.window]
        states = np.hstack(
            [
                list(reference_states(weights, 0, window)),
                list(reference_states(weights, 1, window[::-1]))[::-1],
            ]
        )
        pooled = np.average(
            states, axis=0, weights=np.exp(states @ weights["attention"])
        )
        scores.append(logistic(pooled @ weights["output"] + weights["offset"][0]))
        if start + SMALL_SHAPE.window >= len(vectors):
            break
    return max(scores)


def test_scores_match_sliding_window_reference():
    rng, model = random.Random(5), random_model()
    texts = [
        *(prose(rng, n_words) for n_words in range(25)),
        None,
        " \n",
        "É! -- a\tb_c",
        prose(rng, 5000),
    ]
    texts.append(prose(rng, 20_000).replace(" ", ""))
    expected = [reference_score(model.weights, text) for text in texts]
    assert model.score_texts(pa.array(texts)).to_pylist() == pytest.approx(
        expected, abs=1e-4
    )


def test_every_word_has_nonzero_embedding():
    words = pa.array([*prose(random.Random(6), 50_000).split(), "森林", "x", "?!"])
    assert random_model().word_vectors(words)[:-1].any(axis=1).all()


def test_stratified_sample_applies_per_class_limits(spark):
    rows = [
        *((doc_id, int(doc_id % 100 == 0)) for doc_id in range(1000)),
        (0, 1),
        (None, 1),
        (5000, None),
        (5001, 2),
    ]
    sampled_rows = collect_tuples(
        sample_by_class(make_dataframe(spark, rows, LABELS_SCHEMA), {1: 20, 0: 30})
    )
    assert [doc_id for doc_id, label in sampled_rows if label] == list(
        range(0, 1000, 100)
    ) and len(set(sampled_rows)) == 40


def test_learns_rare_toxic_word_from_small_sample(spark):
    # The toxic word is synthetic. An unstratified sample of 160 rows would contain about one positive example.
    rng = random.Random(7)
    labels = [(doc_id, int(doc_id % 200 == 0)) for doc_id in range(6000)]
    docs = [
        (doc_id, f"{prose(rng, 10)} {'zzarkos' * label} {prose(rng, 10)}")
        for doc_id, label in labels
    ]
    model = fit_toxicity(
        make_dataframe(spark, docs),
        make_dataframe(spark, labels, LABELS_SCHEMA),
        max_rows=160,
    )
    toxic_score, clean_score = evaluate(
        spark, model.score, [f"{prose(rng, 30)} zzarkos", prose(rng, 30)]
    )
    assert toxic_score > 0.7 > 0.3 > clean_score


def test_job_meets_recall_and_false_positive_targets_on_held_out_set(spark, medium):
    predictions = dict(
        collect_tuples(jobs.score_toxicity(spark, medium), "doc_id", "predicted")
    )
    held_out = [
        row
        for row in read_rows(medium, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    false_positive_rate, recall = (
        np.mean(
            [predictions[row["doc_id"]] for row in held_out if row["toxic"] == label]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.01


def test_training_peak_memory_per_word_is_bounded():
    # The texts are synthetic.
    rng = random.Random(8)
    n_texts = 2000
    n_words = 500
    texts = pa.array(
        [" ".join(rng.choices("abcdefghijklmnop", k=n_words)) for _ in range(n_texts)]
    )
    config = ToxicityConfig(
        window=6, stride=6, table_rows=1000, warm_up_steps=1, steps=1
    )
    tracemalloc.start()
    try:
        toxicity._train(texts, np.arange(n_texts) % 4 == 0, config, 0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * n_texts * n_words


def test_trained_weights_are_independent_of_chunk_size(monkeypatch):
    rng = random.Random(9)
    texts = pa.array([prose(rng, 1 + i % 40) for i in range(90)])
    labels = np.arange(90) % 3 == 0
    baseline_weights = toxicity._train(texts, labels, SMALL_SHAPE, 0).weights
    monkeypatch.setattr(toxicity, "SAMPLE_BYTES_AT_ONCE", 300)
    monkeypatch.setattr(warm_up, "TOKENS_AT_ONCE", 25)
    chunked_weights = toxicity._train(texts, labels, SMALL_SHAPE, 0).weights
    assert all(
        np.array_equal(baseline_weights[name], chunked_weights[name])
        for name in baseline_weights
    )
