"""Declarative row filters and column projections."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    contains,
    endswith,
    isnull,
    like,
    lit,
    lower,
    rlike,
    startswith,
    when,
)

from pressmark.functions import text
from pressmark.functions.columns import quoted

# Case-insensitive literal matches. No character in the search string is treated as a wildcard.
NAME_PREDICATES: dict[str, Callable[[Column, Column], Column]] = {
    "exact": operator.eq,
    "contains": contains,
    "prefix": startswith,
    "suffix": endswith,
}
COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}
PATTERN_PREDICATES = {"like": like, "regex": rlike}
UNARY_PREDICATES = {"null": isnull, "present": text.is_present}


class Filter(NamedTuple):
    """A predicate on one column, such as ``Filter("created_at", "ge", "2019-01-01")``.

    ``test`` is ``in`` or a key of one of the mappings above; prefix it with ``not_`` to negate it. As
    in SQL, a predicate and its negation both evaluate to null on null input, except for the ``null`` test.
    """

    column: str
    test: str
    value: Any = None

    def condition(self, df: DataFrame) -> Column:
        column_types = dict(df.dtypes)
        if self.column not in column_types:
            raise ValueError(f"there is no column {self.column!r} to filter on")
        column = col(quoted(self.column))

        def cast_literal(value: Any) -> Column:
            return lit(None if value is None else str(value)).cast(
                column_types[self.column]
            )

        if self.test.startswith("not_"):
            return ~self._replace(test=self.test.removeprefix("not_")).condition(df)
        if self.test in NAME_PREDICATES:
            return NAME_PREDICATES[self.test](
                lower(column), lower(lit(str(self.value)))
            )
        if self.test in COMPARISONS:
            return COMPARISONS[self.test](column, cast_literal(self.value))
        if self.test in PATTERN_PREDICATES:
            return PATTERN_PREDICATES[self.test](column, lit(self.value))
        if self.test in UNARY_PREDICATES:
            return UNARY_PREDICATES[self.test](column)
        if self.test == "in":
            return column.isin(*map(cast_literal, self.value))
        raise ValueError(f"unknown test {self.test!r}")


def all_of(df: DataFrame, filters: Iterable[Sequence]) -> Column:
    """Combine the filters into a single condition with AND."""
    return reduce(
        operator.and_, (Filter(*spec).condition(df) for spec in filters), lit(True)
    )


def apply_filters(df: DataFrame, *filter_groups: Iterable[Sequence]) -> DataFrame:
    """Return the rows that match every filter in at least one filter group."""
    return df.where(
        reduce(operator.or_, (all_of(df, filters) for filters in filter_groups))
    )


def time_range_filters(column: str, start: str, end: str) -> tuple[Filter, Filter]:
    """Return filters for the time range from ``start`` (inclusive) to ``end`` (exclusive)."""
    return Filter(column, "ge", start), Filter(column, "lt", end)


def published_only(df: DataFrame) -> DataFrame:
    """Filter out drafts, including rows where ``published`` is null."""
    return df.where("published")


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (all by default) except those in ``drop``. Pruned columns are never read from storage."""
    if unknown_columns := {*(keep or ()), *drop} - set(df.columns):
        raise ValueError(f"unknown columns: {', '.join(sorted(unknown_columns))}")
    return df.select(*(quoted(name) for name in keep or df.columns if name not in drop))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items())).cast(
            "array<string>"
        )
    )
