"""Samples a corpus to target token shares by iterative proportional fitting, using only SQL expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sign,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pressmark.functions.columns import ColumnOrName, as_column, alias_columns, quoted
from pressmark.operators.joins import (
    lookup,
    materialize_side,
    salted_join,
    with_group_totals,
)
from pressmark.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_with_metrics,
)
from pressmark.session import run_concurrently

log = logging.getLogger(__name__)

# The weight of each value of a column. In a mapping, the key None covers null and all unlisted values.
# A (value, share) DataFrame may be any size. It treats null as an ordinary value and gives unlisted values weight 0.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]
SWEEPS_PER_JOB = 8


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for token count. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def keyword_topic(text: ColumnOrName, n_topics: int) -> Column:
    """Assign an approximate topic to unlabelled text: the MinHash of its long words, modulo ``n_topics``.

    Texts that share more long words are more likely to get the same topic. Returns null if there are no long words.
    """
    keywords = regexp_extract_all(as_column(text), lit(r"\p{L}{8,}"), 0)
    return pmod(
        array_min(transform(keywords, lambda word: xxhash64(lower(word)))),
        lit(n_topics),
    )


def tempered_shares(
    docs: DataFrame,
    column: str,
    power: float = 0.5,
    tokens_col: str = "n_tokens",
    max_boost: float = 1.5,
) -> DataFrame:
    """Compute temperature-sampling targets, with shares proportional to each value's token count raised to ``power``.

    Returns (value, share) for every value that has tokens, including null. If none has tokens, null gets share 1.
    Each share is capped at ``max_boost`` times its original size, so rare classes aren't assigned tokens they lack.
    """
    sizes = docs.groupBy(col(quoted(column)).cast("string").alias("value")).agg(
        F.sum(_token_count(tokens_col)).alias("size")
    )
    weight = F.pow("size", lit(float(power)))
    sizes, totals = materialize_with_metrics(
        sizes.where("size > 0"), size=F.sum("size"), weight=F.sum(weight)
    )
    if not totals["size"]:
        return _share_table(docs.sparkSession, {None: 1.0})

    # Redistribute the excess from capped values to the rest until no further value reaches its cap.
    cap = col("size") * (max_boost / totals["size"])
    scale = 1 / totals["weight"]
    prev_n_capped = 0
    while True:
        is_capped = weight * scale > cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_share, uncapped_weight = sizes.agg(*aggregates).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sizes.select("value", least(weight * scale, cap).alias("share"))
        scale = (1 - capped_share) / uncapped_weight
        prev_n_capped = n_capped


def _token_count(tokens_col: str) -> Column:
    return greatest(col(quoted(tokens_col)).cast("bigint"), lit(0))


def _share_table(spark: SparkSession, weights: Mapping[str | None, float]) -> DataFrame:
    values = pa.array(
        [None if value is None else str(value) for value in weights], pa.string()
    )
    shares = pa.array(map(float, weights.values()), pa.float64())
    return spark.createDataFrame(pa.table({"value": values, "share": shares}))


def _class_key(value: Column) -> Column:
    """Encode a class value as a null-safe join key."""
    return coalesce(concat(lit("="), value), lit(""))


def _build_class_tables(
    spark: SparkSession, targets: Targets
) -> tuple[dict[str, Column], dict[str, DataFrame]]:
    """Build a class key expression and a table of normalized class shares for each target column."""
    class_keys, shares = {}, {}
    for i, (column, weights) in enumerate(targets.items()):
        name = f"class_{i}"
        value = col(quoted(column)).cast("string")
        if not isinstance(weights, DataFrame):
            value = when(
                value.isin([str(key) for key in weights if key is not None]), value
            )
            weights = _share_table(spark, weights)
        total_weight, min_weight = weights.agg(F.sum("share"), F.min("share")).first()
        if not 0 < (total_weight or 0) < math.inf or min_weight < 0:
            raise ValueError(
                f"the weights of {column} must be finite, not negative and not all zero"
            )
        by_class = weights.groupBy(_class_key(col("value").cast("string")).alias(name))
        class_keys[name], shares[name] = _class_key(value), by_class.agg(
            (F.sum("share") / total_weight).alias(f"{name}_share")
        )
    return class_keys, shares


def _rake(
    cells: DataFrame,
    shares: Mapping[str, DataFrame],
    fraction: float,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Fit a sampling probability for each (classes, tokens) cell so that every class meets its target share.

    Each step joins grouped sums back to the cells, so no task has to hold an entire class. If the cell table is small
    enough to broadcast, window functions compute the same sums in a single partition, avoiding shuffles in each sweep.
    """
    for name, table in shares.items():
        cells = lookup(cells, table, name).fillna(0.0, [f"{name}_share"])
    cells, is_small = materialize_side(cells.withColumn("factor", lit(float(fraction))))
    token_budget = fraction * (cells.agg(F.sum("tokens")).first()[0] or 0)
    probability = least("factor", lit(1.0))
    target_tokens = {name: col(f"{name}_share") * token_budget for name in shares}
    totals = {"drawn": F.sum(col("tokens") * probability), "n_cells": count("*")}

    def rescale_factor(target: Column, sampled: Column, n_cells: Column) -> Column:
        return col("factor") * coalesce(try_divide(target, sampled), sign(target))

    def compute_cell_error(target: Column, sampled: Column, n_cells: Column) -> Column:
        return F.abs(target - sampled) / n_cells

    def apply_by_class(
        cells: DataFrame, name: str, output_col: str, build_expr: Callable[..., Column]
    ) -> DataFrame:
        if is_small:
            sums = (total.over(Window.partitionBy(name)) for total in totals.values())
            return cells.withColumn(output_col, build_expr(target_tokens[name], *sums))
        with_totals = with_group_totals(cells, name, **totals)
        return with_totals.withColumn(
            output_col, build_expr(target_tokens[name], *map(col, totals))
        ).drop(*totals)

    prev_error = math.inf
    checkpoints = IterationCheckpoints()
    for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
        cells = cells.repartition(1) if is_small else cells
        with checkpoints.next():
            for name in [*shares] * SWEEPS_PER_JOB:
                cells = apply_by_class(cells, name, "factor", rescale_factor)
            # Sum the errors per column, since each long-tail class on its own is smaller than the tolerance.
            for name in shares:
                cells = apply_by_class(cells, name, f"{name}_miss", compute_cell_error)
            cells, errors = materialize_with_metrics(
                cells, **{name: F.sum(f"{name}_miss") for name in shares}
            )
        max_error = max(errors.values()) / token_budget if token_budget else 0.0
        if max_error <= tolerance or prev_error - max_error <= tolerance:
            break
        prev_error = max_error
    if max_error > tolerance:
        log.warning(
            "the corpus cannot meet all targets; those of one column are missed by %.2g of the sample",
            max_error,
        )
    return cells.select(*shares, probability.alias("probability"))


def mix_to_targets(
    docs: DataFrame,
    targets: Targets,
    fraction: float = 0.5,
    tokens_col: str = "n_tokens",
    seed: int = 0,
    tolerance: float = 1e-4,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to every row.

    In expectation, the selected rows contain ``fraction`` of all tokens and match ``targets`` in every column
    simultaneously. Weights are raked (Deming and Stephan, 1940) until each share is met within ``tolerance``.
    Probabilities are capped at 1, so a class with too few tokens is fully selected and stays below its target. In
    that case, raking stops once the error no longer improves and logs the residual error.

    The random draw depends only on ``doc_id`` and ``seed``, so rows with the same id (including null) share a draw.
    A null class maps to the key None, whose weight defaults to 0. Null or negative ``tokens_col`` values count as 0,
    and those rows are sampled like others in their classes. Existing ``probability`` and ``selected`` columns are
    replaced, all others are preserved, and empty input gives empty output. ``docs`` is scanned twice and is not
    shuffled when there are few cells.
    """
    if not targets or not 0 <= fraction <= 1 or max_sweeps < 1:
        raise ValueError(
            "mixing needs targets, a fraction from 0 to 1 and at least one sweep"
        )
    class_keys, shares = _build_class_tables(docs.sparkSession, targets)
    class_cols = alias_columns(class_keys)
    cells = (
        docs.select(*class_cols, _token_count(tokens_col).alias("tokens"))
        .groupBy(*class_keys)
        .agg(F.sum("tokens").alias("tokens"))
    )
    sampling_rates = _rake(cells, shares, fraction, tolerance, max_sweeps)

    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    passthrough_cols = (
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("probability", "selected")
    )
    with_rates = salted_join(
        docs.select(
            struct(*passthrough_cols).alias("row"),
            uniform_draw.alias("draw"),
            *class_cols,
        ),
        sampling_rates,
        list(class_keys),
    )
    return with_rates.select(
        "row.*", "probability", (col("draw") < col("probability")).alias("selected")
    )


def mix_documents(
    docs: DataFrame,
    columns: Sequence[str],
    targets: Targets | None = None,
    fraction: float = 0.5,
    seed: int = 0,
    n_topics: int = 8,
) -> DataFrame:
    """Apply :func:`mix_to_targets` to raw documents (doc_id, text, source, lang), by source, language and topic.

    Returns ``columns`` plus ``topic`` (from :func:`keyword_topic`), ``n_tokens`` (from :func:`word_count`),
    ``probability`` and ``selected``, replacing existing columns with those names. Any of ``source``, ``lang`` and
    ``topic`` missing from ``targets`` defaults to its :func:`tempered_shares`.
    """
    derived_cols = {
        "topic": keyword_topic("text", n_topics),
        "n_tokens": word_count("text"),
    }
    passthrough_cols = (
        quoted(name) for name in columns if name.lower() not in derived_cols
    )
    enriched = materialize(docs.select(*passthrough_cols, *alias_columns(derived_cols)))
    default_cols = [
        column
        for column in ("source", "lang", "topic")
        if column not in (targets or {})
    ]
    shares = run_concurrently(
        docs.sparkSession,
        lambda column: tempered_shares(enriched, column),
        default_cols,
    )
    return mix_to_targets(
        enriched,
        {**dict(zip(default_cols, shares)), **(targets or {})},
        fraction,
        seed=seed,
    )
