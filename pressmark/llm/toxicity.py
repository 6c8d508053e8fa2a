"""Toxicity scoring with a recurrent network applied to overlapping sliding windows of a text.

Each word has two inputs: its word embedding and the sum of its character n-gram embeddings, which generalizes
to unseen spellings. A text's score is the maximum over its windows.

Words and n-grams are mapped to embeddings by feature hashing, so no word is out of vocabulary. All weights are
trained by gradient descent: first the embeddings on whole documents (:mod:`pressmark.llm.warm_up`), then the
full model on windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pressmark.functions.columns import ColumnOrName
from pressmark.llm import arrays, recurrent
from pressmark.llm.corpus import sample_by_class, labelled_sample
from pressmark.llm.optimize import Adam
from pressmark.llm.spelling import WordFeatureIndex, hashed_features, feature_weights
from pressmark.llm.warm_up import (
    train_feature_weights,
    uniqueness_weights,
    iter_token_batches,
    word_hazard_rates,
)

BYTES_PER_BATCH = 4 * 2**20
SAMPLE_BYTES_AT_ONCE = 2**20
WINDOWS_PER_BATCH = 1024
WORDS_PER_BATCH = 4096
DOCS_PER_CLASS = (32, 32)
WINDOWS_PER_POOL = (32, 8, 24)
# The warm-up weights are log odds. This factor scales them into the gates' responsive range.
VOTE_SCALE = 0.4
NETWORK_RATE, EMBEDDING_RATE = 0.06, 0.05


@dataclass(frozen=True)
class ToxicityConfig:
    """Model and training hyperparameters. Window size and stride are measured in words."""

    window: int = 128
    stride: int = 96
    embedding: int = 4
    hidden: int = 8
    table_rows: int = 2**20
    warm_up_steps: int = 80
    steps: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, or words would go unread"
            )


def _sum_by_group(values: np.ndarray, group_ids: np.ndarray, size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, size) for column in values.T], axis=1
    ).astype(np.float32)


def _embed_words(
    embeddings: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    scales: np.ndarray,
    words: int,
) -> np.ndarray:
    """Concatenate each word's embedding with the weighted sum of its n-gram embeddings."""
    return _sum_by_group(
        embeddings.take(rows, axis=0) * scales[:, None], slots, 2 * words
    ).reshape(words, -1)


def _window_starts(
    offsets: np.ndarray, stops: np.ndarray, shape: ToxicityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and text index of each window. Every text is fully covered, by at least one window."""
    window_counts = (
        1
        + np.maximum(stops - offsets - shape.window + shape.stride - 1, 0)
        // shape.stride
    )
    return np.repeat(offsets, window_counts) + shape.stride * arrays.ranges(
        0, window_counts
    ), arrays.segment_ids(window_counts)


def _padded_windows(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int, pad_id: int
) -> np.ndarray:
    """Return a (position, window) array of token ids, padding each window past the end of its text."""
    positions = starts + np.arange(length)[:, None]
    return np.where(positions < stops, tokens.take(positions, mode="clip"), pad_id)


@dataclass(frozen=True)
class ToxicityModel:
    shape: ToxicityConfig
    weights: recurrent.Weights

    def word_vectors(self, words: pa.Array) -> np.ndarray:
        """Return the input vector for each word, followed by a zero vector for padding."""
        embeddings = self.weights["embeddings"]
        vectors = np.zeros((len(words) + 1, 2 * self.shape.embedding), np.float32)
        for batch, rows, slots in hashed_features(words, len(embeddings)):
            vectors[batch] = _embed_words(
                embeddings,
                rows,
                slots,
                feature_weights(slots),
                batch.stop - batch.start,
            )
        return vectors

    def _score_some(self, texts: pa.Array) -> np.ndarray:
        words, tokens, token_counts = arrays.dictionary_encode_words(texts)
        vectors = self.word_vectors(words)
        stops = np.cumsum(token_counts) - 1
        starts, text_ids = _window_starts(
            arrays.start_offsets(token_counts), stops, self.shape
        )
        max_logits = np.full(len(texts), -np.inf)
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = _padded_windows(
                tokens,
                starts[batch],
                stops[text_ids[batch]],
                self.shape.window,
                len(words),
            )
            inputs = np.ascontiguousarray(vectors.take(windows, axis=0).mT)
            np.maximum.at(
                max_logits, text_ids[batch], recurrent.logits(self.weights, inputs)
            )
        return arrays.sigmoid(max_logits) * (token_counts > 1)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        scores = (
            self._score_some(texts[batch])
            for batch in arrays.text_slices(texts, BYTES_PER_BATCH)
        )
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    def score(self, text: ColumnOrName) -> Column:
        """Return a column with the probability that ``text`` is toxic, computed without a shuffle.

        Texts are never truncated. Null and blank texts score 0. The score depends only on the text, so duplicate
        rows, null ids and other columns do not affect it.
        """

        def scores(texts: pa.Array) -> pa.Array:
            probabilities = self.score_texts(texts)
            arrays.release_freed_memory()
            return probabilities

        return arrow_udf(scores, "double")(text)


def _encode_sample(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run :func:`arrays.dictionary_encode_words` in chunks to limit peak memory, and merge the results."""
    encoded_chunks = (
        arrays.dictionary_encode_words(texts[chunk])
        for chunk in arrays.text_slices(texts, SAMPLE_BYTES_AT_ONCE)
    )
    words, tokens, token_counts = zip(*encoded_chunks)
    merged = pa.concat_arrays(words).dictionary_encode()
    id_mappings = np.split(merged.indices.to_numpy(), np.cumsum(list(map(len, words))))
    return (
        merged.dictionary,
        np.concatenate(list(map(np.take, id_mappings, tokens))),
        np.concatenate(token_counts),
    )


def _top_scoring_windows(
    hazard_rates: np.ndarray,
    tokens: np.ndarray,
    token_counts: np.ndarray,
    shape: ToxicityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each text's highest-hazard inference window and the text's noisy-OR toxicity probability."""
    prefix_sums = np.zeros(len(tokens) + 1)
    total_hazards = np.zeros(len(token_counts))
    for doc_ids, positions in iter_token_batches(token_counts):
        prefix_sums[positions + 1] = token_hazards = hazard_rates[tokens[positions]]
        total_hazards += np.bincount(doc_ids, token_hazards, len(token_counts))
    np.cumsum(prefix_sums, out=prefix_sums)
    stops = np.cumsum(token_counts) - 1
    starts, text_ids = _window_starts(arrays.start_offsets(token_counts), stops, shape)
    order = np.lexsort(
        (
            prefix_sums[starts]
            - prefix_sums[np.minimum(starts + shape.window, stops[text_ids])],
            text_ids,
        )
    )
    return starts[order[arrays.is_run_start(text_ids[order])]], -np.expm1(
        -total_hazards
    )


def _train(
    texts: pa.Array, toxic: np.ndarray, shape: ToxicityConfig, seed: int
) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    weights = recurrent.initial_weights(
        2 * shape.embedding, shape.hidden, 4 * shape.window, rng
    )
    if toxic.all() or not toxic.any():
        weights["output"][:], weights["offset"][:] = 0, np.log(
            (toxic.sum() + 1) / ((~toxic).sum() + 1)
        )
        return ToxicityModel(
            shape, weights | {"embeddings": np.zeros((1, shape.embedding))}
        )

    def sample_indices(sampling_weights: np.ndarray, size: int) -> np.ndarray:
        return rng.choice(
            len(sampling_weights), size, p=sampling_weights / sampling_weights.sum()
        )

    words, tokens, token_counts = _encode_sample(texts)
    arrays.release_freed_memory()
    feature_index = WordFeatureIndex(words, shape.table_rows)
    doc_weights = uniqueness_weights(tokens, token_counts)
    # Sample long documents less often: they cost more to process and give less signal per word.
    weights_by_class = [
        doc_weights * class_mask / (token_counts + 2 * shape.window)
        for class_mask in (toxic, ~toxic)
    ]
    batches = (
        np.concatenate(list(map(sample_indices, weights_by_class, DOCS_PER_CLASS)))
        for _ in range(shape.warm_up_steps)
    )
    warm_up_weights = train_feature_weights(
        feature_index, tokens, token_counts, batches, toxic, shape.table_rows
    )
    word_batches = np.array_split(
        np.arange(len(words)), 1 + len(words) // WORDS_PER_BATCH
    )
    hazard_rates = np.concatenate(
        [
            word_hazard_rates(warm_up_weights, *feature_index.of(word_ids))
            for word_ids in word_batches
        ]
    )
    top_starts, toxic_probs = _top_scoring_windows(
        hazard_rates, tokens, token_counts, shape
    )
    offsets = arrays.start_offsets(token_counts)
    stops = np.cumsum(token_counts) - 1

    embeddings = rng.standard_normal((shape.table_rows, shape.embedding), np.float32)
    embeddings *= 0.01
    embeddings[:, 0] = VOTE_SCALE * warm_up_weights
    weights["input"][:, :, shape.embedding] = weights["input"][:, :, 0]

    # Each step samples positives (top windows of toxic documents), hard negatives (top windows of high-scoring
    # clean documents) and random negatives.
    pools = (
        doc_weights * toxic_probs * toxic,
        doc_weights * toxic_probs * ~toxic,
        doc_weights * ~toxic,
    )
    labels = np.repeat(np.float32([1, 0, 0]), WINDOWS_PER_POOL)
    optimizer = Adam(weights, dict.fromkeys(weights, NETWORK_RATE), shape.steps)
    for _ in range(shape.steps):
        *mined_docs, random_negatives = map(sample_indices, pools, WINDOWS_PER_POOL)
        starts = np.append(
            top_starts[np.concatenate(mined_docs)],
            rng.integers(
                offsets[random_negatives], stops[random_negatives], endpoint=True
            ),
        )
        batch = _padded_windows(
            tokens,
            starts,
            stops[np.searchsorted(stops, starts)],
            shape.window,
            feature_index.padding,
        )
        # Apply a random circular shift to the windows so that a word can appear at any position.
        unique_ids, inverse = np.unique(
            np.roll(batch, rng.integers(shape.window), axis=0).ravel(),
            return_inverse=True,
        )
        rows, slots, scales = feature_index.of(unique_ids)
        inputs = _embed_words(embeddings, rows, slots, scales, len(unique_ids))[
            inverse
        ].reshape(*batch.shape, -1)
        weight_grads, input_grads = recurrent.gradients(
            weights, np.ascontiguousarray(inputs.mT), labels
        )
        slot_grads = _sum_by_group(
            input_grads.mT.reshape(batch.size, -1), inverse, len(unique_ids)
        ).reshape(-1, shape.embedding)
        for column, gradient in zip(embeddings.T, slot_grads.T):
            np.subtract.at(column, rows, EMBEDDING_RATE * scales * gradient[slots])
        optimizer.step(weight_grads)
    return ToxicityModel(shape, weights | {"embeddings": embeddings})


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    shape: ToxicityConfig = ToxicityConfig(),
    max_rows: int = 6000,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of ``docs`` (doc_id, text) using ``labels`` (doc_id, label), where 1 is toxic and 0 is clean.

    The sample is capped at ``max_rows`` documents and ``max_bytes`` of text. Duplicate rows count once, and rows
    containing a null are dropped. A quarter of the rows are reserved for toxic documents, however rare they are.
    Every training step is class-balanced. If either class is missing, the model scores every non-blank text with
    the smoothed fraction of toxic examples, which is 0.5 for an empty sample.
    """
    labels = sample_by_class(labels, {1: max_rows // 4, 0: max_rows - max_rows // 4})
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    model = _train(sample["text"], sample["label"].to_numpy() == 1, shape, seed)
    del sample
    arrays.release_freed_memory()
    return model
