"""Fuzzy blocking keys for 64-bit fingerprints: any two within Hamming distance four always share a key.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of its 4096 codewords,
its *nearest* codeword. A word's *nearby* codewords, six at most, are those nearest to it and to its one-bit neighbours.
Words one bit apart have each other's nearest codeword nearby, and words two bits apart share a nearby codeword.

A fingerprint is split into three segments. By the pigeonhole principle, four bit errors leave one of two cases:

- One segment is intact, and another has at most two errors. The key combines the first with a nearby codeword of the
  second.
- Two segments have one error each, and the third at most two. The key combines a nearby codeword of every segment,
  at least one of which is the nearest.

This yields about 100 keys of 33 bits or more, so random collisions are rare even among billions of fingerprints.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR_POLYNOMIAL = 0b101011100011
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_NEARBY = 6
NO_CODEWORD = 2**INDEX_BITS


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _errors_by_syndrome() -> np.ndarray:
    patterns = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_syndromes(errors))]


ERROR_PATTERNS = _errors_by_syndrome()


def nearby_codewords(words: np.ndarray, width: int = WORD_BITS) -> np.ndarray:
    """Return the indices of each word's nearby codewords, nearest first, padded with ``NO_CODEWORD``."""
    flip_masks = np.append(0, 1 << np.arange(width))
    errors = ERROR_PATTERNS[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
    decoded = (words[:, None] ^ flip_masks ^ errors) >> CHECK_BITS
    neighbours = np.sort(decoded[:, 1:])
    neighbours[
        (neighbours == decoded[:, :1]) | (np.diff(neighbours, prepend=-1) == 0)
    ] = NO_CODEWORD
    return np.hstack([decoded[:, :1], np.sort(neighbours)[:, : MAX_NEARBY - 1]])


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all fingerprints, and the index of the fingerprint that each key belongs to."""
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in SEGMENTS]
    nearby = [
        nearby_codewords(words, width) for words, (_, width) in zip(segments, SEGMENTS)
    ]

    combos = np.array(
        [combo for combo in product(range(MAX_NEARBY), repeat=3) if 0 in combo]
    )
    first, second, third = (
        codewords[:, indices] for codewords, indices in zip(nearby, combos.T)
    )
    tables = [
        (
            (first << INDEX_BITS | second) << INDEX_BITS | third,
            (first | second | third) < NO_CODEWORD,
        )
    ]
    for exact, fuzzy in permutations(range(3), 2):
        tables.append(
            (
                segments[exact][:, None] << INDEX_BITS | nearby[fuzzy],
                nearby[fuzzy] < NO_CODEWORD,
            )
        )

    keys = [
        table[is_valid] | table_id << 3 * INDEX_BITS
        for table_id, (table, is_valid) in enumerate(tables)
    ]
    return np.concatenate(keys), np.concatenate(
        [np.nonzero(is_valid)[0] for _, is_valid in tables]
    )
