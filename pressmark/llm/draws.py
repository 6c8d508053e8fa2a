"""Keyed random number streams, so that draws are deterministic regardless of partitioning or batching."""

from __future__ import annotations

import numpy as np

from pressmark.llm.arrays import HASH_MULTIPLIER, mix64


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return mix64(mix64(mix64(values)))


class RandomStreams:
    """One random number stream per 64-bit key. Different ``seeds`` produce different streams for the same keys."""

    def __init__(self, keys: np.ndarray, *seeds: int):
        self._states = _mix_bits(
            keys.astype(np.uint64)
            ^ np.random.SeedSequence(seeds).generate_state(1, np.uint64)
        )

    def uniform(self, indices: np.ndarray) -> np.ndarray:
        """Draw the next value in the open interval (0, 1) from each selected stream. ``indices`` must be distinct."""
        self._states[indices] = states = self._states[indices] + HASH_MULTIPLIER
        return ((_mix_bits(states) >> np.uint64(12)) + 0.5) / 2.0**52

    def integers(
        self, indices: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Draw an integer between ``low`` and ``high``, inclusive, from each selected stream."""
        return low + (self.uniform(indices) * (high - low + 1)).astype(np.int64)

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Draw a gamma variate from every stream by rejection sampling (Marsaglia and Tsang, 2000)."""
        pending = np.arange(len(shapes))
        variates = self.uniform(pending) ** (1 / shapes)
        while len(pending):
            d = shapes[pending] + 2 / 3
            normal = np.sqrt(-2 * np.log(self.uniform(pending))) * np.cos(
                2 * np.pi * self.uniform(pending)
            )
            v = np.maximum(1 + normal / np.sqrt(9 * d), 1e-100) ** 3
            accepted = np.log(self.uniform(pending)) < normal**2 / 2 + d * (
                1 - v + np.log(v)
            )
            variates[pending[accepted]] *= (d * v)[accepted]
            pending = pending[~accepted]
        return variates
