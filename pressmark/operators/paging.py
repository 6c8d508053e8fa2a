"""Paginate a table by a total order, either in full or one page at a time using a cursor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    struct,
)

from pressmark import scratch
from pressmark.catalog import TableSpec
from pressmark.functions.columns import quoted
from pressmark.operators import ordering
from pressmark.operators.filters import Filter

# Maps each sort column to whether it is descending. Nulls sort as the smallest value.
SortOrder = Mapping[str, bool]


def total_order(spec: TableSpec, sort: Sequence[str] = ()) -> SortOrder:
    """Build an order from ``sort`` (``-name`` is descending), the table's default sort, then its key or all columns."""
    default_sort = [f"-{spec.sort_descending}"] if spec.sort_descending else []
    order: dict[str, bool] = {}
    for name in (*sort, *default_sort, *([spec.key] if spec.key else spec.columns)):
        order.setdefault(name.removeprefix("-"), name.startswith("-"))
    return order


def sort_columns(order: SortOrder) -> list[Column]:
    return [
        desc(quoted(name)) if descending else asc(quoted(name))
        for name, descending in order.items()
    ]


def _with_page_numbers(numbered: DataFrame, size: int, n_matching: Column) -> DataFrame:
    row_offset = col("position") - 1
    return numbered.select(
        expr(f"(position - 1) DIV {size:d} + 1 AS page"),
        (row_offset % size + 1).cast("int").alias("page_row"),
        "row.*",
        n_matching.cast("bigint").alias("n_matching"),
    )


def paginate(df: DataFrame, order: SortOrder, size: int) -> DataFrame:
    """Add 1-based ``page`` and ``page_row`` and the total row count ``n_matching``, using one distributed sort."""
    materialized, metrics = scratch.materialize_with_metrics(
        df.select(struct("*").alias("row")), matches=count("*")
    )
    sort_exprs = [
        desc(col("row")[name]) if descending else asc(col("row")[name])
        for name, descending in order.items()
    ]
    return _with_page_numbers(
        ordering.number_rows(materialized, sort_exprs), size, lit(metrics["matches"])
    )


def next_page(
    df: DataFrame, order: SortOrder, size: int, cursor: Mapping[str, Any]
) -> DataFrame:
    """Return the next ``size`` rows of :func:`paginate` after ``cursor``, the last row returned.

    An empty cursor returns the first page. The cursor is applied as a filter, so only each task's top rows are
    sorted. Its ``page`` and ``page_row`` are used only to break ties between exact duplicates.
    """
    after_cursor = lit(not cursor)
    equals_cursor = lit(bool(cursor))
    for name, descending in order.items() if cursor else ():
        if name not in cursor:
            raise ValueError(f"the cursor lacks the column {name}")
        is_null = isnull(quoted(name))
        if cursor[name] is None:
            value_after = ~is_null & (not descending)
            value_equal = is_null
        else:
            value_after = Filter(
                name, "lt" if descending else "gt", cursor[name]
            ).condition(df) | (is_null & descending)
            value_equal = Filter(name, "eq", cursor[name]).condition(df)
        after_cursor = after_cursor | (equals_cursor & value_after)
        equals_cursor = equals_cursor & value_equal

    n_matching, n_after, n_equal = df.agg(
        count("*"), count_if(after_cursor), count_if(equals_cursor)
    ).first()
    n_before = n_matching - n_after - n_equal
    ties_to_skip = n_equal
    if n_equal > 1 and "page" in cursor:
        ties_to_skip = min(
            max((cursor["page"] - 1) * size + cursor["page_row"] - n_before, 1), n_equal
        )
    limited = (
        df.where(after_cursor | equals_cursor)
        .orderBy(*sort_columns(order))
        .offset(ties_to_skip)
        .limit(size)
    )
    page = ordering.cap_rows(limited.select(struct("*").alias("row")), size)
    position = col("position").cast("bigint") + (n_before + ties_to_skip)
    return _with_page_numbers(
        page.withColumn("position", position), size, lit(n_matching)
    )
