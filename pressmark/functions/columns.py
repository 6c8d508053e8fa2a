"""Helpers for building column expressions, mainly to avoid re-evaluating expensive ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, lit, nullif, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_columns(**values: Any) -> list[Column]:
    """Return a literal column for each keyword argument, aliased with its name."""
    return [lit(value).alias(name) for name, value in values.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so that it is evaluated exactly once per row.

    Spark inlines a column's expression into every filter that references it, then applies predicate
    pushdown. Using a generator (``explode``) prevents both.
    """
    return explode(array(value))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
