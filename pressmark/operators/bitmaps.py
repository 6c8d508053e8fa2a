"""Sets of rows represented as bitmaps in ordinary columns.

Rows are assigned to *blocks* of 64. A set is a sparse table of (block, bits) that omits empty blocks. Set
operations then become bitwise operations within a block, and the fixed block size avoids skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, monotonically_increasing_id, when


def with_bit_positions(df: DataFrame) -> DataFrame:
    """Add each row's ``block`` and ``bit`` without a shuffle. The values are non-deterministic until materialized."""
    position_cols = {
        "block": expr("shiftright(_slot, 6)"),
        "bit": expr("shiftleft(1L, int(_slot & 63))"),
    }
    return (
        df.withColumn("_slot", monotonically_increasing_id())
        .withColumns(position_cols)
        .drop("_slot")
    )


def masks(members: DataFrame, *keys: str) -> DataFrame:
    """Build a (block, bits) bitmap per group of ``keys``, sorted so that reading one stored bitmap can skip the rest."""
    return (
        members.groupBy(*keys, "block")
        .agg(bit_or("bit").alias("bits"))
        .sortWithinPartitions(*keys, "block")
    )


def union_bitmaps(bitmaps: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row per block, with a column per named condition holding the union of the matching bitmaps."""
    unions = (
        bit_or(when(condition, col("bits")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return bitmaps.groupBy("block").agg(*unions)
