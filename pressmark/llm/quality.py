"""Score text quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score depends on its own features and those of the previous and next lines. Transition weights
model the dependency between adjacent labels. A text's quality is the expected fraction of its bytes in good lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pressmark.functions.columns import ColumnOrName
from pressmark.llm import arrays
from pressmark.llm.corpus import labelled_sample
from pressmark.llm.optimize import minimize

# Byte classes whose frequencies are used as line features. All other bytes, mostly lowercase letters, share one class.
BYTE_KINDS = (
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    ".,;:",
    "!?",
    "|/\\",
    "\"'()-",
    "#$%&*+<=>@[]^_`{}~",
)
BYTES_PER_BATCH = 2**20
# A line's features use about as much memory as processing this many bytes of its text.
LINE_OVERHEAD = 32
MAX_EMISSION_SCORE = 100.0
# During training, every Nth document is appended to the previous one's sequence so the model sees label changes.
SPLICE_EVERY = 4


class Lines(NamedTuple):
    """Non-blank lines from a batch of texts: source text index, line number, and trimmed content."""

    text: np.ndarray
    number: np.ndarray
    content: pa.Array


def _count_distinct_per_line(
    line_ids: np.ndarray, values: np.ndarray, n_lines: int
) -> np.ndarray:
    packed = np.sort(line_ids << 32 | values)
    return np.bincount(packed[arrays.is_run_start(packed)] >> 32, minlength=n_lines)


def split_lines(texts: pa.Array) -> Lines:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    counts = line_lists.value_lengths().to_numpy()
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = np.flatnonzero(arrays.byte_lengths(lines))
    return Lines(
        arrays.segment_ids(counts)[non_blank],
        arrays.ranges(0, counts)[non_blank],
        lines.take(non_blank),
    )


def line_features(lines: pa.Array) -> np.ndarray:
    """Compute per-line features: byte class frequencies, word repetition, length, and first/last byte indicators."""
    lengths = arrays.byte_lengths(lines)
    n = len(lines)
    class_lookup = np.full(256, len(BYTE_KINDS), np.uint8)
    for class_id, chars in enumerate(BYTE_KINDS):
        class_lookup[list(chars.encode())] = class_id
    class_ids = class_lookup[arrays.concat_bytes(lines)]
    n_classes = len(BYTE_KINDS) + 1
    class_counts = np.bincount(
        np.repeat(np.arange(n) * n_classes, lengths) + class_ids,
        minlength=n * n_classes,
    ).reshape(n, n_classes)

    _, word_ids, n_words = arrays.dictionary_encode_words(lines)
    line_ids = arrays.segment_ids(n_words)
    bigram_hashes = (word_ids.astype(np.int64) * 2654435761 + np.roll(word_ids, 1)) & (
        2**32 - 1
    )
    has_prev_word = ~arrays.is_run_start(line_ids)
    repeat_counts = [
        np.bincount(line_ids[~arrays.is_run_start(word_ids)], minlength=n),
        n_words - _count_distinct_per_line(line_ids, word_ids, n),
        n_words
        - 1
        - _count_distinct_per_line(
            line_ids[has_prev_word], bigram_hashes[has_prev_word], n
        ),
    ]
    rates = np.column_stack(
        [
            class_counts[:, :-1] / lengths[:, None],
            *(count / n_words for count in repeat_counts),
        ]
    )
    first = class_ids[arrays.start_offsets(lengths)]
    last = class_ids[np.cumsum(lengths) - 1]
    return np.column_stack(
        [
            rates,
            np.sqrt(rates),
            np.log(lengths),
            np.log(lengths / n_words),
            first == 0,
            last == 3,
        ]
    )


def _add_context_features(features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, sequence start and end flags, and a bias term."""
    is_end = np.roll(is_start, -1)
    lag = np.roll(features, 1, axis=0) * ~is_start[:, None]
    lead = np.roll(features, -1, axis=0) * ~is_end[:, None]
    return np.column_stack(
        [features, lag, lead, is_start, is_end, np.ones(len(is_start))]
    )


def _forward_pass(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each line's log-odds of being good, given its sequence's emission scores up to that line.

    Each step is a 2 x 2 matrix. A parallel prefix scan computes their cumulative products in O(log n) iterations.
    """
    emission_potentials = np.stack([np.ones(len(emissions)), np.exp(emissions)])
    step_matrices = (
        np.where(is_start, 1.0, np.exp(transitions)[:, :, None]) * emission_potentials
    )
    positions = np.arange(len(is_start))
    max_offset = (positions - np.maximum.accumulate(positions * is_start)).max(
        initial=0
    )
    stride = 1
    while stride <= max_offset:
        left = step_matrices[:, :, :-stride]
        right = step_matrices[:, :, stride:]
        product = left[:, :1] * right[0] + left[:, 1:] * right[1]
        step_matrices[:, :, stride:] = product / product.sum(axis=(0, 1))
        stride *= 2
    return np.log(step_matrices[0, 1]) - np.log(step_matrices[0, 0])


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run exact inference on concatenated sequences, where ``is_start`` marks the first line of each.

    ``emissions`` holds each line's score for the good label, and ``transitions[a, b]`` scores label b after label a.
    Returns each line's probability of being good, the expected transition counts, and the log partition function.
    """
    emissions = np.clip(emissions, -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE)
    forward = _forward_pass(emissions, is_start, transitions)
    backward = _forward_pass(
        emissions[::-1], np.roll(is_start, -1)[::-1], transitions.T
    )[::-1]

    def to_probabilities(log_odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp([log_odds, -log_odds]))

    non_start_idx = np.flatnonzero(~is_start)
    incoming = (
        to_probabilities(forward[non_start_idx - 1])[:, None]
        * np.exp(transitions)[:, :, None]
    )
    joint = incoming * to_probabilities(backward[non_start_idx])
    log_partition = (
        np.logaddexp(0, forward).sum() + np.log(incoming[:, 0].sum(axis=0)).sum()
    )
    return (
        arrays.sigmoid(forward + backward - emissions),
        (joint / joint.sum(axis=(0, 1))).sum(axis=2),
        log_partition,
    )


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def _label(self, texts: pa.Array) -> tuple[Lines, np.ndarray]:
        lines = split_lines(texts)
        is_start = arrays.is_run_start(lines.text)
        # Store only each line's contributions to its own and its neighbours' emission scores, not its full features.
        feature_weights = self.weights[:-3].reshape(3, -1)
        position_weights = self.weights[-3:]
        contributions = np.empty((len(is_start), 3))
        for batch in arrays.slice_by_size(
            arrays.byte_lengths(lines.content) + LINE_OVERHEAD, BYTES_PER_BATCH
        ):
            contributions[batch] = (
                (line_features(lines.content[batch]) - self.mean)
                / self.spread
                @ feature_weights.T
            )
        emissions = _add_context_features(contributions, is_start) @ np.append(
            np.eye(3), position_weights
        )
        return lines, forward_backward(emissions, is_start, self.transitions)[0]

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines, good_probs = self._label(texts)
        lengths = arrays.byte_lengths(lines.content)
        good_bytes, total_bytes = (
            np.bincount(lines.text, lengths * weight, len(texts))
            for weight in (good_probs, 1)
        )
        return pa.array(np.clip(good_bytes / np.maximum(total_bytes, 1), 0, 1))

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        lines, good_probs = self._label(texts)
        columns = [lines.number, arrays.byte_lengths(lines.content), good_probs]
        scored_lines = pa.StructArray.from_arrays(columns, ["line", "n_bytes", "good"])
        return arrays.list_array(
            np.bincount(lines.text, minlength=len(texts)), scored_lines
        )

    @staticmethod
    def _column(score_fn, text: ColumnOrName, sql_type: str) -> Column:
        def score_in_batches(texts: pa.Array) -> pa.Array:
            batches = list(arrays.text_slices(texts, BYTES_PER_BATCH)) or [slice(0)]
            return pa.concat_arrays([score_fn(texts[batch]) for batch in batches])

        return arrow_udf(score_in_batches, sql_type)(text)

    def score(self, text: ColumnOrName) -> Column:
        """Return a quality score from 0 to 1 for each text, computed without a shuffle.

        All lines are scored, with no limit on count or length. Null and blank texts have no good lines and score 0.
        The score depends only on the text, so duplicate rows, null ids and other columns do not affect it.
        """
        return self._column(self._scores, text, "double")

    def line_scores(self, text: ColumnOrName) -> Column:
        """Return each non-blank line's zero-based line number, byte length, and probability of being good."""
        return self._column(
            self._line_scores,
            text,
            "array<struct<line: bigint, n_bytes: bigint, good: double>>",
        )


def _train(
    texts: pa.Array, labels: np.ndarray, penalty: float, steps: int
) -> QualityModel:
    lines = split_lines(texts)
    raw_features = line_features(lines.content)
    n_lines = max(1, len(lines.text))
    mean = raw_features.sum(axis=0) / n_lines
    scale = np.sqrt(((raw_features - mean) ** 2).sum(axis=0) / n_lines) + 0.05
    is_start = arrays.is_run_start(lines.text - (lines.text + 1) // SPLICE_EVERY)
    features = _add_context_features((raw_features - mean) / scale, is_start)
    line_labels = labels[lines.text]
    observed_counts = np.bincount(
        (2 * np.roll(line_labels, 1) + line_labels)[~is_start], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.clip(
            features @ params[:-4], -MAX_EMISSION_SCORE, MAX_EMISSION_SCORE
        )
        marginals, expected_counts, log_partition = forward_backward(
            emissions, is_start, params[-4:].reshape(2, 2)
        )
        loss = log_partition - emissions @ line_labels - params[-4:] @ observed_counts
        gradient = np.append(
            (marginals - line_labels) @ features,
            expected_counts.ravel() - observed_counts,
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    best_params = minimize(objective, np.zeros(features.shape[1] + 4), steps)
    return QualityModel(mean, scale, best_params[:-4], best_params[-4:].reshape(2, 2))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 8 * 2**20,
    penalty: float = 1.0,
    steps: int = 60,
) -> QualityModel:
    """Train on a sample of ``docs`` (doc_id, text) using ``labels`` (doc_id, label), where 1 is good and 0 is bad.

    Lines inherit their document's label. The sample is capped at ``max_rows`` documents and ``max_bytes`` of text.
    Rows are deduplicated, and rows containing nulls are dropped. With no training examples, every line scores 0.5.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    return _train(sample["text"], sample["label"].to_numpy(), penalty, steps)
