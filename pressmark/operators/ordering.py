"""Sorting, row numbering, row limits and keyset pagination."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from pressmark import scratch

ROW_CAP = 6000


class Cursor(NamedTuple):
    """A keyset pagination cursor: the sort value (possibly None) and key of the last row returned."""

    value: Any
    key: Any


def number_rows(
    df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number in a total order, without moving all rows to one partition.

    Rows are range-partitioned and sorted in parallel, then offset by the sizes of the preceding
    partitions. ``within`` restarts the numbering per group and must be non-null and low-cardinality.
    """
    partitioned = scratch.materialize(
        df.orderBy(*within, *order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned.groupBy("_range", *within).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", *within, (cumulative_count - col("last")).alias("_shift")
    )
    # Safe to broadcast: one row per shuffle partition and group, regardless of table size.
    with_offsets = partitioned.join(broadcast(offsets), ["_range", *within])
    return with_offsets.select(
        (col("_serial") + col("_shift")).alias("position"), *df.columns
    )


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Add a numeric suffix to duplicate column names, e.g. ``slug_2``, so that the DataFrame can be written."""
    names: list[str] = []
    for name in df.columns:
        names.append(
            _make_unique_name(name, [*names, *df.columns])
            if name.lower() in map(str.lower, names)
            else name
        )
    return df.toDF(*names)


def _make_unique_name(name: str, existing_names: Sequence[str]) -> str:
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in map(str.lower, existing_names)
    )


def cap_rows(
    sorted_df: DataFrame, limit: int = ROW_CAP, flag: str = "truncated"
) -> DataFrame:
    """Return the first ``limit`` rows in their current order, with a leading ``position`` and a truncation flag.

    If either column name already exists, the added column gets a numeric suffix, e.g. ``position_2``.
    After a sort, each task keeps only its top ``limit + 1`` rows, and only that many reach the window functions.
    """
    if limit < 1:
        raise ValueError("the row cap must be at least 1")
    limited = with_unique_column_names(sorted_df.limit(limit + 1))
    position, flag = (
        _make_unique_name(name, limited.columns) for name in ("position", flag)
    )
    numbered = limited.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("serial")
    ).select(
        row_number().over(Window.orderBy("serial")).alias(position),
        "row",
        (F.count("*").over(Window.partitionBy()) > limit).alias(flag),
    )
    return numbered.where(col(position) <= limit).select(position, "row.*", flag)


def top_rows(df: DataFrame, order: Sequence[Column], size: int) -> DataFrame:
    """Return the first ``size`` rows sorted by ``order``, with a ``position`` column."""
    return cap_rows(df.orderBy(*order), size, "_more").drop("_more")


def page_after(
    df: DataFrame,
    sort_column: str,
    key: str,
    cursor: Cursor | None = None,
    size: int = ROW_CAP,
) -> DataFrame:
    """Return the page strictly after ``cursor``, by ``sort_column`` descending (nulls last), then ``key`` descending.

    The cursor predicate is pushed down to the scan, so later pages cost no more than the first.
    Adds the ``position`` and ``has_more`` columns.
    """
    if cursor is not None:
        dtypes = dict(df.dtypes)
        sort_value = col(sort_column)
        key_after_cursor = col(key) < lit(str(cursor.key)).cast(dtypes[key])
        if cursor.value is None:
            df = df.where(sort_value.isNull() & key_after_cursor)
        else:
            cursor_value = lit(str(cursor.value)).cast(dtypes[sort_column])
            df = df.where(
                sort_value.isNull()
                | (sort_value < cursor_value)
                | ((sort_value == cursor_value) & key_after_cursor)
            )
    return cap_rows(
        df.orderBy(desc_nulls_last(sort_column), desc(key)), size, "has_more"
    )
