"""Per-variable summary statistics. Null, NaN and infinite values are excluded from value statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    max_by,
    percentile_approx,
    size,
    stddev_samp,
    struct,
    when,
)

from pressmark import scratch
from pressmark.catalog import VIEWS
from pressmark.functions import numbers
from pressmark.functions.columns import alias_columns
from pressmark.operators import medians
from pressmark.operators.joins import salted_join

STATISTICS_VIEW = VIEWS["variable_statistics"]
# Up to this fraction of all rows, materializing the large variables is cheaper than filtering for them on every pass.
COPY_THRESHOLD = 0.5


def with_finite_value(values: DataFrame) -> DataFrame:
    return values.withColumn("value", numbers.finite("obs_value"))


def bounded_state_aggregates() -> list[Column]:
    """Return the aggregates of ``value`` and ``obs_year`` that use constant-size state per group."""
    return alias_columns(
        {
            "n_rows": count("*"),
            "n_values": count("value"),
            "min_year": F.min("obs_year"),
            "max_year": F.max("obs_year"),
            "min_value": F.min("value"),
            "max_value": F.max("value"),
            "mean_value": avg("value"),
            "stddev_value": stddev_samp("value"),
        }
    )


def variable_statistics(
    values: DataFrame,
    variable_filter: Callable[[DataFrame], DataFrame] | None = None,
    group_limit: int = medians.MAX_GROUP_SIZE,
) -> DataFrame:
    """Compute exact statistics for every variable, or only for those selected by ``variable_filter``.

    ``variable_filter`` receives a DataFrame of (variable_id, n_rows, loaded_at). All rows of a variable
    are counted, including duplicates and revisions. Row counts are computed first, and variables with
    at most ``group_limit`` rows are summarised in a single aggregation. Larger ones are never collected
    in one task: they use a two-stage distinct count for entities and iterative range narrowing for the
    median. This takes several passes, so their rows are materialized unless they exceed ``COPY_THRESHOLD``.
    """
    values = with_finite_value(values)
    sizes = values.groupBy("variable_id").agg(
        count("*").alias("n_rows"), F.max("loaded_at").alias("loaded_at")
    )
    is_large = col("n_rows") > group_limit
    row_share = Observation()
    sizes = sizes.observe(
        row_share,
        (F.sum(when(is_large, col("n_rows"))) / F.sum("n_rows")).alias("large"),
    )
    selected = (
        variable_filter(sizes) if variable_filter else sizes.where(is_large)
    ).select("variable_id", is_large.alias("is_large"))
    selected, metrics = scratch.materialize_with_metrics(
        selected, large=count_if("is_large")
    )
    values = values.drop("obs_value", "loaded_at")
    large_variables = selected.where("is_large")

    if variable_filter:
        small_group_rows = salted_join(
            values, selected.where("NOT is_large"), "variable_id"
        )
    elif metrics["large"]:
        small_group_rows = salted_join(
            values, large_variables, "variable_id", "left"
        ).where("is_large IS NULL")
    else:
        small_group_rows = values
    summary = small_group_rows.groupBy("variable_id").agg(
        *bounded_state_aggregates(),
        size(collect_set("entity_id")).cast("bigint").alias("n_entities"),
        medians.small_group_median(col("value")).alias("median_value"),
    )
    if metrics["large"]:
        large_group_rows = salted_join(values, large_variables, "variable_id").drop(
            "is_large"
        )
        if row_share.get["large"] <= COPY_THRESHOLD:
            values = large_group_rows = scratch.materialize(large_group_rows)
        large_stats = large_group_rows.groupBy("variable_id")
        large_stats = large_stats.agg(
            *bounded_state_aggregates(), count_distinct("entity_id").alias("n_entities")
        )
        large_medians = medians.large_group_medians(
            values, large_variables, "variable_id", group_limit
        )
        summary = summary.unionByName(
            large_stats.join(
                large_medians.toDF("variable_id", "median_value"), "variable_id", "left"
            )
        )
    return summary.select(*STATISTICS_VIEW.columns)


def latest_per_key(rows: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Return the row with the greatest value in the ``order`` column for each key. Nulls rank lowest."""
    keys = [key] if isinstance(key, str) else key
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(payload, struct(order)).alias("row"))
        .select(*keys, "row.*")
    )


def _finite_rows(values: DataFrame) -> DataFrame:
    return (
        with_finite_value(values)
        .select("variable_id", "value")
        .where("value IS NOT NULL")
    )


def approximate_quantiles(
    values: DataFrame, percentiles: Sequence[int], rank_error: float = 0.002
) -> DataFrame:
    """Return approximate percentiles as (variable_id, n_values, p05, ...). Each is an observed value of the variable."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    aggregated = (
        _finite_rows(values)
        .groupBy("variable_id")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
    )
    columns = {
        f"p{percentile:02d}": col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return aggregated.select("variable_id", "n_values", *alias_columns(columns))


def histograms(values: DataFrame, num_bins: int) -> DataFrame:
    """Return equal-width histograms as (variable_id, bin, n, min_value, max_value), omitting empty bins."""
    values = _finite_rows(values)
    bounds = values.groupBy("variable_id").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_number = numbers.bin_number(col("value"), col("low"), col("high"), num_bins)
    return (
        salted_join(values, bounds, "variable_id")
        .groupBy("variable_id", bin_number.alias("bin"))
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
