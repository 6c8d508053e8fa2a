"""Gibbs updates for the table counts of a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating only through the table count of each dish, so individual assignments are not
stored. Each update resamples all customers of a dish as one block. Marginalising over seating arrangements,
``t`` tables have the weight

    S(customers, t) * base_prob**t * prod(strength + discount * (other tables + i) for i in range(t))

where ``S`` is a generalised Stirling number and ``base_prob`` is the dish's probability in the parent restaurant
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pressmark.llm.draws import RandomStreams
from pressmark.llm.stirling import log_coefficients

SLICE_STEPS = 2


def log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma by Stirling's series at ``values + 3``. The error is below 1e-5 for all positive inputs."""
    shifted = values + 3.0
    series = (1 / 12 - 1 / (360 * shifted * shifted)) / shifted + 0.5 * np.log(
        2 * np.pi
    )
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + series
        - np.log(values * (values + 1.0) * (values + 2.0))
    )


@dataclass(frozen=True)
class Restaurant:
    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predictive(self, customers, tables, total_customers, total_tables, base_prob):
        """Return the predictive probability of a dish, given its customer and table counts."""
        backoff_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + backoff_weight * base_prob) / (
            self.strength + total_customers
        )

    def first_seating(self, customers: np.ndarray) -> np.ndarray:
        return np.ceil(customers**self.discount).astype(np.int64)

    def log_weight(self, customers, tables, other_tables, log_base_prob) -> np.ndarray:
        """Return the unnormalised log probability of a table count."""
        log_table_factor = log_gamma(
            self.strength / self.discount + other_tables + tables
        ) - log_gamma(tables + 1.0)
        return (
            log_coefficients(customers, tables, self.discount)
            + log_table_factor
            + tables * log_base_prob
        )

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_tables: np.ndarray | int,
        base_prob: np.ndarray | float,
        rng: RandomStreams,
    ) -> np.ndarray:
        """Resample each dish's table count, conditional on the current counts of the other dishes.

        Uses slice sampling, which needs only a few evaluations regardless of the customer count. Each dish has
        its own random stream in ``rng``.
        """
        other_tables = np.maximum(total_tables - tables, 0)
        tables = tables.copy()
        log_base_prob = np.broadcast_to(
            np.log(np.maximum(base_prob, 1e-300, dtype=np.float64)), tables.shape
        )

        def log_conditional(dishes: np.ndarray, counts: np.ndarray) -> np.ndarray:
            return self.log_weight(
                customers[dishes], counts, other_tables[dishes], log_base_prob[dishes]
            )

        for _ in range(SLICE_STEPS):
            dishes = np.flatnonzero(customers > 1)
            slice_level = log_conditional(dishes, tables[dishes]) + np.log(
                rng.uniform(dishes)
            )
            low = np.ones_like(dishes)
            high = customers[dishes]
            while len(dishes):
                proposed = rng.integers(dishes, low, high)
                current = tables[dishes]
                accepted = log_conditional(dishes, proposed) >= slice_level
                tables[dishes[accepted]] = proposed[accepted]
                low = np.where(proposed < current, proposed + 1, low)
                high = np.where(proposed > current, proposed - 1, high)
                active = np.flatnonzero(~accepted & (low < high))
                dishes, slice_level, low, high = (
                    dishes[active],
                    slice_level[active],
                    low[active],
                    high[active],
                )
        return tables
