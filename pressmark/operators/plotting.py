"""Downsample a table into binned points for plotting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from pressmark.functions import numbers, times
from pressmark.functions.columns import quoted

AGGREGATES = {"avg": avg, "sum": F.sum, "min": F.min, "max": F.max}


def _to_axis_value(df: DataFrame, name: str) -> Column:
    """Convert a numeric, date or timestamp column to finite doubles, preserving order."""
    value = col(quoted(name))
    data_type = df.select(quoted(name)).schema[0].dataType
    if isinstance(data_type, (DateType, TimestampNTZType)):
        value = times.epoch_micros(value.cast("timestamp_ntz"))
    elif not isinstance(data_type, NumericType):
        raise ValueError(f"{name} holds neither numbers nor times")
    return numbers.finite(value.cast("double"))


def binned_points(
    df: DataFrame,
    x: str,
    y: str,
    series: str | None = None,
    aggregate: str = "avg",
    bins: int = 100,
) -> DataFrame:
    """Split ``x`` into ``bins`` equal-width bins and return (series, bin, first_x, last_x, n, y) per non-empty bin.

    All series share the same bins. Rows with a null or non-finite ``x`` or ``y`` cannot be plotted and are dropped.
    """
    if aggregate not in AGGREGATES:
        raise ValueError(f"the aggregate must be one of {', '.join(AGGREGATES)}")
    valid_points = df.select(
        (col(quoted(series)) if series else lit("all")).cast("string").alias("series"),
        col(quoted(x)).alias("x"),
        _to_axis_value(df, x).alias("place"),
        _to_axis_value(df, y).alias("height"),
    ).where("place IS NOT NULL AND height IS NOT NULL")
    x_min, x_max = (
        lit(bound).cast("double")
        for bound in valid_points.agg(F.min("place"), F.max("place")).first()
    )
    return valid_points.groupBy(
        "series", numbers.bin_number(col("place"), x_min, x_max, bins).alias("bin")
    ).agg(
        F.min("x").alias("first_x"),
        F.max("x").alias("last_x"),
        count("*").alias("n"),
        AGGREGATES[aggregate]("height").alias("y"),
    )
