"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    sort_array,
    when,
)

from pressmark.functions.columns import let
from pressmark.operators.joins import salted_join
from pressmark.scratch import materialize_with_metrics

# Maximum number of values per group that a task collects in memory.
MAX_GROUP_SIZE = 500_000
# Number of equal quantile intervals used to sketch the values inside a bracket.
QUANTILE_GRID_SIZE = 200


def _midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values without overflowing."""
    return when(low == high, low).otherwise(low / 2 + high / 2)


def small_group_median(value: Column) -> Column:
    """Return a median aggregate that collects the whole group in memory. Check the group size first."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return _midpoint(
            get(sorted_values, shiftright(size - 1, 1)),
            get(sorted_values, shiftright(size, 1)),
        )

    return let(sort_array(collect_list(value)), median_of_sorted)


def _value_in_bracket() -> Column:
    return expr("IF(value > low AND value < high, value, NULL)")


def _aggregate_brackets(
    values: DataFrame, brackets: DataFrame, key: str, agg_expr: Column
) -> DataFrame:
    """Aggregate and count the values inside each bracket, and rank the two middle values relative to the bracket."""
    return (
        salted_join(values, brackets.select(key, "low", "high"), key)
        .groupBy(key, "low", "high")
        .agg(
            agg_expr.alias("contents"),
            count(_value_in_bracket()).alias("n_inside"),
            expr("(count(*) + 1) DIV 2 - count_if(value <= low) AS lower_rank"),
            expr("count(*) DIV 2 + 1 - count_if(value <= low) AS upper_rank"),
        )
    )


def _narrow_brackets(values: DataFrame, brackets: DataFrame, key: str) -> DataFrame:
    """Narrow each bracket to the approximate quantiles around its middle values, with a one-step safety margin."""
    probabilities = [
        index / QUANTILE_GRID_SIZE for index in range(QUANTILE_GRID_SIZE + 1)
    ]
    sketches = _aggregate_brackets(
        values,
        brackets,
        key,
        percentile_approx(_value_in_bracket(), probabilities, 10 * QUANTILE_GRID_SIZE),
    )

    def rank_to_grid_index(rank_column: str) -> Column:
        return col(rank_column) * QUANTILE_GRID_SIZE / greatest("n_inside", lit(1))

    def get_quantile(index: Column, min_index: int, max_index: int) -> Column:
        """Return the quantile at ``index``, or null if it is out of range so that the current bound is kept."""
        return get(
            "contents",
            greatest(least(index, lit(max_index)), lit(min_index)).cast("int"),
        )

    return sketches.select(
        key,
        coalesce(
            get_quantile(
                floor(rank_to_grid_index("lower_rank")) - 1, -1, QUANTILE_GRID_SIZE
            ),
            "low",
        ).alias("low"),
        coalesce(
            get_quantile(
                ceil(rank_to_grid_index("upper_rank")) + 1, 0, QUANTILE_GRID_SIZE + 1
            ),
            "high",
        ).alias("high"),
        # The new bracket covers fewer than five grid intervals, plus the two middle values.
        expr(f"n_inside * 5 DIV {QUANTILE_GRID_SIZE} + 2 AS most_inside"),
    )


def large_group_medians(
    values: DataFrame, groups: DataFrame, key: str, limit: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Return (key, median) for each key in ``groups`` that has values. The ``value`` column must be finite.

    Each group tracks a bracket (lower and upper bounds) around its middle values. Each iteration uses
    fixed-size aggregates to count the values up to the lower bound and sketch the quantiles inside.
    The sketch's error bound lets the bracket shrink by a factor of at least 40. Values are collected
    and sorted only once at most ``limit`` remain inside. Values equal to a bound are only counted,
    so heavily duplicated values need no extra memory.
    """
    values = values.select(key, "value").where("value IS NOT NULL")
    brackets = groups.selectExpr(key, "double('-inf') AS low", "double('inf') AS high")
    max_bracket_size = math.inf
    while max_bracket_size > max(limit, 2):
        brackets, metrics = materialize_with_metrics(
            _narrow_brackets(values, brackets, key), fullest=F.max("most_inside")
        )
        max_bracket_size = metrics["fullest"] or 0

    def value_at(rank: Column) -> Column:
        boundary_value = when(rank < 1, col("low")).when(
            rank > col("n_inside"), col("high")
        )
        return boundary_value.otherwise(element_at("contents", rank.cast("int")))

    median = _midpoint(value_at(col("lower_rank")), value_at(col("upper_rank")))
    return _aggregate_brackets(
        values, brackets, key, sort_array(collect_list(_value_in_bracket()))
    ).select(key, median.alias("median"))
