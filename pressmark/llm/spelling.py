"""Feature hashing for words: maps each word and its character n-grams to rows of a lookup table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressmark.llm import arrays

# Character n-gram lengths in bytes. N-grams include the spaces that pad each word.
GRAM_BYTES = (4, 5, 6, 7, 8)
WORDS_PER_BATCH = 2**16
FEATURE_DECAY_THRESHOLD = 64


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN\pM]+", " "), " "
    )


def word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of feature codes and slots. Word ``i`` uses slot ``2 * i`` and its n-grams use ``2 * i + 1``."""
    normalized = _normalize_words(words)
    yield arrays.string_hashes(normalized), 2 * np.arange(len(words))
    empty = pa.scalar("", normalized.type)
    space = pa.scalar(" ", normalized.type)
    padded = pc.binary_join_element_wise(empty, normalized, empty, space)
    text = arrays.concat_bytes(padded)
    word_ends = np.cumsum(arrays.byte_lengths(padded))
    for batch_start in range(0, len(text), WORDS_PER_BATCH):
        offsets = np.arange(batch_start, min(batch_start + WORDS_PER_BATCH, len(text)))
        packed_bytes = arrays.sliding_uint64(text[batch_start : offsets[-1] + 8])
        word_ids = np.searchsorted(word_ends, offsets, "right")
        remaining_bytes = word_ends[word_ids] - offsets
        for width in GRAM_BYTES:
            valid_starts = np.flatnonzero(remaining_bytes >= width)
            yield packed_bytes[valid_starts] & np.uint64(
                256**width - 1
            ), 2 * word_ids[valid_starts] + 1


def _rows(codes: np.ndarray, table_rows: int) -> np.ndarray:
    return (arrays.mix64(codes) * arrays.HASH_MULTIPLIER >> np.uint64(33)).view(
        np.int64
    ) * table_rows >> 31


def hashed_features(
    words: pa.Array, table_rows: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, table rows, slots) per batch of words, sorted by slot and deduplicated within each slot."""
    for batch in arrays.text_slices(words, WORDS_PER_BATCH):
        chunks = (
            slots << 32 | _rows(codes, table_rows)
            for codes, slots in word_features(words[batch])
        )
        packed = np.sort(np.concatenate(list(chunks)))
        packed = packed[arrays.is_run_start(packed)]
        yield batch, packed.astype(np.int32), packed >> 32


def feature_weights(slots: np.ndarray) -> np.ndarray:
    """Return each feature's weight in its slot's sum.

    Weights decay for long words so that length alone does not inflate the activation.
    """
    return ((1 + (np.bincount(slots) - 1) / FEATURE_DECAY_THRESHOLD) ** -0.5).astype(
        np.float32
    )[slots]


class WordFeatureIndex:
    """Maps each word to the table rows of its features. An extra word with no features is used to pad windows."""

    def __init__(self, words: pa.Array, table_rows: int):
        batches = (
            (rows, np.bincount(slots // 2))
            for _, rows, slots in hashed_features(words, table_rows)
        )
        self._rows, counts = map(np.concatenate, zip(*batches))
        self._counts = np.append(counts, 0)
        self._starts = arrays.start_offsets(self._counts)
        self.padding = len(words)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature rows, slots and weights of ``words``. Slots are numbered by position in ``words``."""
        word_ids = arrays.segment_ids(self._counts[words])
        # A word's first feature is the word itself.
        slots = 2 * word_ids + ~arrays.is_run_start(word_ids)
        return (
            self._rows[arrays.ranges(self._starts[words], self._counts[words])],
            slots,
            feature_weights(slots),
        )
