"""Warm-up phase for the toxicity network: pretrains only the embeddings, on whole documents.

Labels are document-level, and one toxic word in thousands gives a recurrent network almost no gradient, so this
phase omits the recurrence. Each word is scored from its embeddings, and the scores are combined by noisy-OR
pooling, in which a word that accounts for a label explains away the others (Viola, Platt and Zhang,
"Multiple instance boosting for object detection", 2005).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from pressmark.llm import arrays
from pressmark.llm.spelling import WordFeatureIndex

# The prior log odds of an unseen word, and the noisy-OR leak rate for toxic labels that no word explains.
WORD_BIAS, UNEXPLAINED = -7.0, 0.005
# Upper bound on a word's hazard rate (not an optimizer step size). Even the most toxic word leaves a document
# clean with probability exp(-MAX_LEARNING_RATE), so co-occurring words still receive a gradient.
MAX_LEARNING_RATE = 2.0
LEARNING_RATE, LARGEST_STEP = 1.0, 0.05
# The L1 penalty exceeds the clipped gradient of any single document, so only shared features are learned.
PENALTY, LARGEST_PULL = 0.012, 0.01
TOKENS_AT_ONCE = 2**16


def iter_token_batches(
    token_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document index and position of every token, in batches of whole documents."""
    offsets = arrays.start_offsets(token_counts)
    for batch in arrays.slice_by_size(token_counts, TOKENS_AT_ONCE):
        yield batch.start + arrays.segment_ids(token_counts[batch]), arrays.ranges(
            offsets[batch], token_counts[batch]
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left << 32 | right)
    packed = packed[arrays.is_run_start(packed)]
    return (packed >> 32).astype(np.int32), packed.astype(np.uint32)


def uniqueness_weights(tokens: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Return a weight per document: 1 if it shares no word trigrams, and about 1/n for each of n near-duplicates."""

    def sample_trigrams(
        doc_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        last, middle, first = (
            tokens.take(positions - lag, mode="wrap").astype(np.uint64)
            for lag in range(3)
        )
        hashes = arrays.mix64(arrays.mix64(arrays.mix64(last) + middle) + first)
        sampled = np.flatnonzero(hashes % np.uint64(4) == 0)
        return _distinct_pairs(
            doc_ids[sampled], (hashes[sampled] >> np.uint64(32)).astype(np.int64)
        )

    pair_docs, trigram_ids = map(
        np.concatenate,
        zip(*(sample_trigrams(*batch) for batch in iter_token_batches(token_counts))),
    )
    _, trigram_ids, doc_freqs = np.unique(
        trigram_ids, return_inverse=True, return_counts=True
    )
    return (
        np.bincount(pair_docs, 1 / doc_freqs[trigram_ids], len(token_counts)) + 1
    ) / (np.bincount(pair_docs, minlength=len(token_counts)) + 1)


def word_hazard_rates(
    weights: np.ndarray, rows: np.ndarray, slots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return each word's hazard rate: the negative log probability that it leaves a document clean."""
    return MAX_LEARNING_RATE * arrays.sigmoid(
        WORD_BIAS + np.bincount(slots // 2, weights[rows] * scales)
    )


def train_feature_weights(
    feature_index: WordFeatureIndex,
    tokens: np.ndarray,
    token_counts: np.ndarray,
    batches: Iterable[np.ndarray],
    toxic: np.ndarray,
    table_rows: int,
) -> np.ndarray:
    """Learn a weight for each embedding table row, taking one gradient descent step per batch of documents."""
    pair_chunks = (
        _distinct_pairs(doc_ids, tokens[positions])
        for doc_ids, positions in iter_token_batches(token_counts)
    )
    pair_docs, pair_words = map(np.concatenate, zip(*pair_chunks))
    distinct_counts = np.bincount(pair_docs)
    weights = np.zeros(table_rows, np.float32)
    offsets = arrays.start_offsets(distinct_counts)
    for doc_ids in batches:
        word_ids, inverse = np.unique(
            pair_words[arrays.ranges(offsets[doc_ids], distinct_counts[doc_ids])],
            return_inverse=True,
        )
        pair_docs, (rows, slots, scales) = arrays.segment_ids(
            distinct_counts[doc_ids]
        ), feature_index.of(word_ids)
        hazard_rates = word_hazard_rates(weights, rows, slots, scales)
        doc_grads = 1 + toxic[doc_ids] / np.expm1(
            -UNEXPLAINED - np.bincount(pair_docs, hazard_rates[inverse])
        )
        word_grads = np.bincount(
            inverse,
            np.maximum(
                doc_grads[pair_docs]
                * (hazard_rates * (1 - hazard_rates / MAX_LEARNING_RATE))[inverse],
                -LARGEST_PULL,
            ),
        )
        step = np.clip(LEARNING_RATE * word_grads, -LARGEST_STEP, LARGEST_STEP).astype(
            np.float32
        )
        np.subtract.at(weights, rows, step[slots // 2] * scales)
        shrinkage = np.float32(
            LEARNING_RATE * PENALTY * toxic[doc_ids].sum() / toxic.sum()
        )
        weights -= np.clip(weights, -shrinkage, shrinkage)
    return weights
