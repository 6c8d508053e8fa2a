"""Generalised Stirling numbers ``S(c, t)``: the total weight of all seatings of c customers at t tables.

Small values are computed by recurrence and large values from the generating function. For a discount d,

    S(c, t) * t! * d**t / c!  is the coefficient of z**c in  (1 - (1 - z)**d)**t,

and Cauchy's integral formula gives that coefficient at a cost independent of c. The two methods agree to seven
digits for discounts up to 0.95.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

LOOKUP_TABLE_SIZE = 1024
NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(80)
# The integration contour's tilt from the vertical, and its cutoff in multiples of the integrand's peak width.
LEAN, REACH = 0.55, 400.0
BISECTION_STEPS = 28


@lru_cache(maxsize=4)
def tabulated(discount: float, size: int = LOOKUP_TABLE_SIZE) -> np.ndarray:
    """Build a lookup table of log coefficients for all (customers, tables) up to ``size``, using the recurrence."""
    lookup = np.full((size + 1, size + 1), -np.inf)
    lookup[1, 1] = np.log(discount)
    for customers in range(1, size):
        tables = np.arange(1, customers + 1)
        scaled_row = lookup[customers, tables] - np.log(customers + 1)
        next_row = lookup[customers + 1]
        next_row[tables] = scaled_row + np.log(customers - discount * tables)
        next_row[tables + 1] = np.logaddexp(
            next_row[tables + 1], scaled_row + np.log(discount * (tables + 1))
        )
    return lookup


def _log1mexp(log_values: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(log_values))`` for complex inputs, avoiding precision loss at both extremes."""
    result = np.empty_like(log_values)
    is_small = log_values.real < -1
    result[~is_small] = np.log(-np.expm1(log_values[~is_small]))
    neg_exp = -np.exp(log_values[is_small])
    result[is_small] = np.log1p(
        2 * neg_exp.real + np.abs(neg_exp) ** 2
    ) / 2 + 1j * np.angle(1 + neg_exp)
    return result


def _table_size_moments(
    decay: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and variance of the table size when each customer has weight ``z = exp(-decay)``."""
    odds = 1 / np.expm1(decay)
    mean = discount * odds / np.expm1(discount * np.log1p(odds))
    return mean, mean * (1 + (1 - discount) * odds - mean)


def log_coefficients_by_quadrature(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Compute the log coefficients by Gauss-Legendre quadrature along a ray in ``-log z`` from the saddle point."""
    low, high = 1 / customers, np.log(customers)
    for _ in range(BISECTION_STEPS):
        saddle = np.sqrt(low * high)
        mean, variance = _table_size_moments(saddle, discount)
        exceeds_target = tables * mean > customers
        low = np.where(exceeds_target, saddle, low)
        high = np.where(exceeds_target, high, saddle)
    width = np.minimum(saddle, np.maximum(tables * variance, 1) ** -0.5)[:, None]
    half_span = np.arcsinh(np.minimum(REACH, np.pi / width)) / 2
    scaled_nodes = half_span * (NODES + 1)
    direction = width * (1j - LEAN)

    contour = np.column_stack(
        [saddle, saddle[:, None] + direction * np.sinh(scaled_nodes)]
    )
    log_generating_fn = tables[:, None] * _log1mexp(discount * _log1mexp(-contour))
    log_integrand = log_generating_fn + customers[:, None] * contour
    integrand = np.exp(log_integrand - log_integrand[:, :1])
    # With few tables the generating function is nearly 1. Subtract that constant: it adds nothing and costs precision.
    is_near_one = log_generating_fn[:, 0].real > -0.5
    integrand[is_near_one] *= -np.expm1(-log_generating_fn[is_near_one])
    integral = (
        integrand[:, 1:] * direction * np.cosh(scaled_nodes) * half_span * NODE_WEIGHTS
    ).imag.sum(axis=1)
    return log_integrand[:, 0].real + np.log(integral / np.pi)


def log_coefficients(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return ``log(S(c, t) * t! * discount**t / c!)`` for any c customers and t tables with 1 <= t <= c."""
    log_coeffs = tabulated(discount).take(
        customers * (LOOKUP_TABLE_SIZE + 1) + tables, mode="clip"
    )
    if len(large := np.flatnonzero(customers > LOOKUP_TABLE_SIZE)):
        log_coeffs[large] = log_coefficients_by_quadrature(
            customers[large], tables[large], discount
        )
    return log_coeffs
