"""Facets: the most frequent values of a column, with their counts."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    row_number,
    spark_partition_id,
    struct,
)

from pressmark.functions import times
from pressmark.functions.columns import literal_columns, quoted
from pressmark.operators.joins import union_by_name
from pressmark.session import run_concurrently

FACET_SIZE = 30
SKETCH_MERGE_GROUPS = 512


def _unpivot_facets(
    df: DataFrame, facets: Mapping[str, Column], *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per facet and non-null value, so all facets share one scan and one shuffle."""
    facet_structs = (
        struct(*literal_columns(facet=name), value.cast("string").alias("facet_value"))
        for name, value in facets.items()
    )
    return df.select(inline(array(*facet_structs)), *extra_columns).where(
        "facet_value IS NOT NULL"
    )


def _columns_by_name(columns: Sequence[str]) -> dict[str, Column]:
    return {name: col(quoted(name)) for name in columns}


def _counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("n"))


def _top_values(counts: DataFrame, size: int) -> DataFrame:
    """Rank each facet's values by count and keep the top ``size``.

    The rank filter limits each task to its local top ``size + 1`` values before the shuffle,
    so even a facet with billions of values shuffles only a few rows per task.
    """
    facet_window = Window.partitionBy("facet")
    ranked = counts.withColumn(
        "rank", row_number().over(facet_window.orderBy(desc("n"), "facet_value"))
    )
    top_ranked = ranked.where(col("rank") <= size + 1).withColumn(
        "truncated", F.max("rank").over(facet_window) > size
    )
    return top_ranked.where(col("rank") <= size)


def column_facets(
    df: DataFrame, columns: Sequence[str], size: int = FACET_SIZE
) -> DataFrame:
    """Return (facet, facet_value, n, rank, truncated) for the most frequent non-null values of each column."""
    return _top_values(_counts(_unpivot_facets(df, _columns_by_name(columns))), size)


def date_facets(df: DataFrame, column: str, size: int = FACET_SIZE) -> DataFrame:
    """Return ``day``, ``month`` and ``year`` facets for a timestamp column, rolled up from daily counts."""
    daily_counts = df.groupBy(times.day(column).alias("day")).agg(count("*").alias("n"))
    periods = _unpivot_facets(
        daily_counts,
        {unit: times.period("day", unit) for unit in times.PERIOD_FORMATS},
        "n",
    )
    return _top_values(
        periods.groupBy("facet", "facet_value").agg(F.sum("n").alias("n")), size
    )


def array_facet(df: DataFrame, values: Column, size: int = FACET_SIZE) -> DataFrame:
    """Return (facet_value, n, rank) for the most frequent array elements, counting each at most once per row."""
    elements = df.select(explode(array_distinct(values)).alias("facet_value")).where(
        "facet_value IS NOT NULL"
    )
    sort_keys = (desc("n"), "facet_value")
    return (
        _counts(elements)
        .orderBy(*sort_keys)
        .limit(size)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_keys)))
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Estimate which values make up at least a ``min_support`` fraction of each column's non-null values.

    Each task emits one fixed-size frequent-items sketch per column instead of shuffling rows. Sketches
    are merged in two stages so that no task has to merge them all, and are sized to keep the frequency
    error within ``min_support / 10``. The reporting threshold is ``0.75 * min_support``, so no value
    above ``min_support`` is missed and none below half of it is reported.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    bucketed_values = _unpivot_facets(df, _columns_by_name(columns)).withColumn(
        "tier", spark_partition_id() % SKETCH_MERGE_GROUPS
    )
    sketches = bucketed_values.groupBy("facet", "tier").agg(
        expr(f"approx_top_k_accumulate(facet_value, {max_items_tracked}) AS sketch"),
        count("*").alias("n_filled"),
    )
    merged = sketches.groupBy("facet").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
        ),
        F.sum("n_filled").alias("n_filled"),
    )
    estimates = merged.select(
        "facet", inline("top").alias("facet_value", "n"), "n_filled"
    )
    return estimates.where(col("n") >= 0.75 * min_support * col("n_filled"))


def _candidate_facet_columns(df: DataFrame, max_distinct: int) -> list[str]:
    """Return the columns that may have at most ``max_distinct`` distinct values, based on a sketch of all rows.

    Each value hashes to one bit of a small bitmap, so the number of set bits is a lower bound on cardinality.
    Tasks emit only their bitmaps, and the result is independent of row order.
    """
    n_words = max_distinct // 16 + 1

    def build_bit_count_expr(name: str) -> str:
        bit_index = f"IF({name} IS NULL, NULL, pmod(xxhash64({name}), {64 * n_words}))"
        masks = (
            f"IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, int({bit_index})), 0)"
            for word_index in range(n_words)
        )
        return " + ".join(f"nvl(bit_count(bit_or({mask})), 0)" for mask in masks)

    bit_counts = df.selectExpr(
        *(build_bit_count_expr(quoted(name)) for name in df.columns)
    ).first()
    return [
        name
        for name, bit_count in zip(df.columns, bit_counts)
        if bit_count <= max_distinct
    ]


def suggested_facets(
    tables: Mapping[str, DataFrame], max_distinct: int = FACET_SIZE
) -> DataFrame:
    """Return (table_name, column_name, n_distinct, n_filled) for the columns suitable as facets.

    A column qualifies if it has 2 to ``max_distinct`` distinct values and at least one repeats. The result
    is exact: the sketch only prunes columns that cannot qualify, which avoids shuffling IDs and long
    strings, and the remaining columns are counted over all rows.
    """
    spark = next(iter(tables.values())).sparkSession
    candidates = run_concurrently(
        spark, lambda df: _candidate_facet_columns(df, max_distinct), tables.values()
    )
    unpivoted_dfs = [
        _unpivot_facets(df, _columns_by_name(columns)).select(
            *literal_columns(table_name=name), "*"
        )
        for (name, df), columns in zip(tables.items(), candidates)
        if columns
    ]
    if not unpivoted_dfs:
        unpivoted_dfs = [
            spark.createDataFrame(
                [], "table_name string, facet string, facet_value string"
            )
        ]
    return (
        _counts(union_by_name(unpivoted_dfs))
        .groupBy("table_name", col("facet").alias("column_name"))
        .agg(count("*").alias("n_distinct"), F.sum("n").alias("n_filled"))
        .where(
            col("n_distinct").between(2, max_distinct)
            & (col("n_distinct") < col("n_filled"))
        )
    )
