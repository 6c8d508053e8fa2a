"""Count events in overlapping time spans without a range join.

A range join would pair each event with every span containing it. Instead, each count is the difference
of two prefix sums, computed over hierarchical time buckets (*ticks*): the events in earlier coarse
ticks, plus those in earlier fine ticks within the same coarse tick.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from pressmark.functions import times
from pressmark.operators.joins import skew_aware_join, salted_join, union_by_name

# Tick length at each level, as log2 of microseconds: 1 microsecond, about 4 seconds, about 19 hours.
TICK_BITS = (0, 22, 36)


def _with_ticks(df: DataFrame, time_col: str, *keep_cols: Column | str) -> DataFrame:
    """Explode to one row per level, with ``keep_cols``, the timestamp's ``tick`` and its enclosing ``parent`` tick."""
    tick_exprs = [f"shiftright(micros, {bits})" for bits in TICK_BITS]
    level_structs = (
        f"({level} AS level, {parent} AS parent, {tick} AS tick)"
        for level, (tick, parent) in enumerate(pairwise([*tick_exprs, "0L"]))
    )
    with_micros = df.withColumn("micros", times.epoch_micros(time_col))
    return with_micros.select(
        *keep_cols, expr(f"inline(array({', '.join(level_structs)}))")
    )


def count_in_spans(events: DataFrame, spans: DataFrame, group_col: str) -> DataFrame:
    """For each span, count the events with the same ``group_col`` from ``start`` (inclusive) to ``end`` (exclusive).

    The event timestamp column is ``at``. The result has ``n`` and the other columns of ``spans``, which must
    uniquely identify a span. The cost is linear, and a window partition has at most one row per tick of its parent.
    """
    span_key = [name for name in spans.columns if name not in ("start", "end")]
    partition_cols = [group_col, "level", "parent"]
    tick_key = [*partition_cols, "tick"]
    signs = {"start": -1, "end": 1}
    boundaries = union_by_name(
        _with_ticks(spans, bound, *span_key, lit(sign).alias("sign"))
        for bound, sign in signs.items()
    )
    # The finest ticks only matter near a span boundary, so most events need no level 0 row.
    boundary_buckets = (
        boundaries.where("level = 0")
        .selectExpr(group_col, "parent AS moment", "true AS is_near")
        .distinct()
    )
    bucketed_events = events.select(
        group_col,
        "at",
        shiftright(times.epoch_micros("at"), TICK_BITS[1]).alias("moment"),
    )
    flagged_events = salted_join(
        bucketed_events, boundary_buckets, [group_col, "moment"], "left"
    )
    event_ticks = _with_ticks(flagged_events, "at", group_col, "is_near").where(
        "level > 0 OR is_near"
    )

    prefix_sums = (
        event_ticks.selectExpr(*tick_key, "1 AS n")
        .union(boundaries.selectExpr(*tick_key, "0 AS n"))
        .groupBy(*tick_key)
        .agg(F.sum("n").alias("n"), (F.min("n") == 0).alias("is_probed"))
        .withColumn(
            "earlier",
            F.sum("n").over(Window.partitionBy(*partition_cols).orderBy("tick"))
            - col("n"),
        )
        .where("is_probed")
        .select(*tick_key, "earlier")
    )
    return (
        skew_aware_join(boundaries, prefix_sums, tick_key)
        .groupBy(*span_key)
        .agg(expr("sum(sign * earlier) AS n"))
    )
