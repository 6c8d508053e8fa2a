"""Arithmetic that is safe on NaN, infinities and very large values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, when

from pressmark.functions.columns import ColumnOrName, as_column

# Doubles at or above this magnitude have no fractional part.
DOUBLE_INTEGER_THRESHOLD = float(2**52)


def finite(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark sorts NaN above infinity."""
    return when(F.abs(value) < math.inf, as_column(value))


def round_to(value: Column, decimals: Column) -> Column:
    """Round half away from zero to a per-row number of decimal places."""
    scale_factor = F.pow(lit(10.0), decimals)
    scaled = F.abs(value) * scale_factor
    rounded = floor(scaled + 0.5)
    return when(
        scaled < DOUBLE_INTEGER_THRESHOLD,
        when(value < 0, -rounded).otherwise(rounded) / scale_factor,
    ).otherwise(value)


def bin_number(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the value's zero-based index among equal-width bins from ``low`` to ``high``; the last includes ``high``."""
    bin_index = floor((value - low) / (high - low) * num_bins)
    return (
        when(high > low, least(bin_index, lit(num_bins - 1))).otherwise(0).cast("int")
    )
