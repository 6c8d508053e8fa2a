"""Array idioms shared by the code that runs inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each piece begins when pieces of these lengths are laid end to end."""
    return np.cumsum(counts, dtype=np.int64) - counts


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """The number of the piece that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for every pair, end to end."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into even slices of at most ``limit`` in total size, plus the size of one element."""
    total = max(1, int(sizes.sum()))
    even = -(-total // -(-total // limit))
    cuts = np.flatnonzero(is_run_start(start_offsets(sizes) // even))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes each."""
    return slice_by_size(byte_lengths(texts) + 1, limit)


def concat_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts, end to end."""
    texts = texts.drop_null().cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8)
    bounds = np.frombuffer(offsets, np.int64, texts.offset + len(texts) + 1)
    return np.frombuffer(data, np.uint8)[bounds[texts.offset] : bounds[-1]]


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space and lower-case A-Z. Each text, even a null one, ends in one empty word.

    Returns the distinct words, each word of the texts as an index into them, and each text's number of words.
    """
    nothing = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    ended = pc.binary_join_element_wise(texts.fill_null(nothing), nothing, space)
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))
    encoded = split.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        split.value_lengths().to_numpy().astype(np.int64),
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def sliding_uint64(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian number. Zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), "<u8", padded, strides=(1,)).copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit numbers."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Lists of the given lengths, filled from ``values`` in order."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def release_freed_memory() -> None:
    """Give the memory of freed arrays back to the system. Arrow and glibc would keep it for the life of the process."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
