"""Time series operations on observations: current values, changes, moving averages and ranks.

Observations are deduplicated to one row per variable, entity and year before any window function
runs. A series then has at most one row per calendar year, however often it was loaded or revised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    expr,
    first,
    floor,
    lag,
    lead,
    least,
    lit,
    rank,
    row_number,
    struct,
    when,
)

from pressmark.functions import numbers, times
from pressmark.functions.columns import alias_columns
from pressmark.operators.joins import split_by_hot_keys, union_by_name

OBSERVATION_KEY = ("variable_id", "entity_id", "obs_year")
RANK_PARTITION_COLUMNS = ("variable_id", "obs_year")
HAS_COMPLETE_KEY = "entity_id IS NOT NULL AND obs_year IS NOT NULL"


def _revision_order() -> Column:
    """Build the sort key for an observation's revisions: load time, then finite value as the tiebreaker."""
    return struct("loaded_at", numbers.finite("obs_value").alias("obs_value"))


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row per complete key. Its value is null if the latest load had no finite value."""
    latest = (
        observations.where(HAS_COMPLETE_KEY)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max(_revision_order()).alias("winner"))
    )
    return latest.select(*OBSERVATION_KEY, "winner.obs_value", "winner.loaded_at")


def current_values(
    observations: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return (variable_id, entity_id, obs_year, obs_value) for each key whose latest value is not null.

    If ``partition_by`` (a subset of the key) is given, the deduplication shuffle also co-locates each group, so a
    window over it needs no further shuffle. Hot groups stay spread across partitions, and the added
    ``is_gathered`` column is false for them.
    """
    if not partition_by:
        return (
            latest_observations(observations)
            .where("obs_value IS NOT NULL")
            .drop("loaded_at")
        )
    non_skewed, skewed = split_by_hot_keys(
        observations.where(HAS_COMPLETE_KEY), partition_by
    )
    colocated = current_values(non_skewed.repartition(*partition_by)).withColumn(
        "is_gathered", lit(True)
    )
    return colocated.unionByName(
        current_values(skewed).withColumn("is_gathered", lit(False))
    )


def _series_window() -> Window:
    return Window.partitionBy("variable_id", "entity_id").orderBy(
        col("obs_year").cast("bigint")
    )


def with_changes(current: DataFrame) -> DataFrame:
    """Add each value's previous and next year, and its change since the previous and the first value."""
    series_window = _series_window()
    value = col("obs_value")
    cumulative_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    return current.withColumns(
        {
            "previous_year": lag("obs_year").over(series_window),
            "next_year": lead("obs_year").over(series_window),
            "change": value - lag(value).over(series_window),
            "change_since_first": value - first(value).over(cumulative_window),
        }
    )


def moving_averages(current: DataFrame, years: int, points: int) -> DataFrame:
    """Compute the rolling count and mean over ``years`` years, the mean over ``points`` rows, and the running max."""
    series_window = _series_window()
    years_window = series_window.rangeBetween(1 - years, 0)
    rolling_stats = {
        f"n_{years}_years": count("*").over(years_window),
        f"mean_{years}_years": avg("obs_value").over(years_window),
        f"mean_{points}_points": avg("obs_value").over(
            series_window.rowsBetween(1 - points, 0)
        ),
        "running_max": F.max("obs_value").over(
            series_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return current.select(*OBSERVATION_KEY, *alias_columns(rolling_stats))


def _quartile(position: Column, size: Column) -> Column:
    """Compute the equivalent of ``ntile(4)`` from a row position and group size, with larger buckets first."""
    base_size, remainder = floor(size / 4), size % 4
    return sum(
        (
            (position > base_size * i + least(remainder, lit(i))).cast("int")
            for i in (1, 2, 3)
        ),
        lit(1),
    )


def top_entities(current: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` entities by value for each variable and year, with their ranks.

    Groups co-located by :func:`current_values` are counted and ranked without a shuffle. For other groups, each task
    keeps only its local top N before the shuffle. Ranks depend only on those rows, and the quartile on a
    plain count, so no task sorts all entities of a hot variable and year.
    """
    partition_cols = list(RANK_PARTITION_COLUMNS)
    rank_window = Window.partitionBy(*partition_cols).orderBy(desc("obs_value"))
    position_window = Window.partitionBy(*partition_cols).orderBy(
        desc("obs_value"), "entity_id"
    )
    full_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(position_window).alias("position")
    ranks = {
        "value_rank": rank().over(rank_window),
        "distinct_rank": dense_rank().over(rank_window),
    }

    def select_top_n(df: DataFrame, *extra_cols: Column) -> DataFrame:
        return (
            df.select("*", position, *extra_cols)
            .where(col("position") <= top_n)
            .withColumns(ranks)
        )

    current = current.dropna(subset=partition_cols)
    is_colocated = (
        col("is_gathered") if "is_gathered" in current.columns else lit(False)
    )
    colocated = current.where(is_colocated)
    distributed = current.where(~is_colocated)
    group_sizes = distributed.groupBy(*partition_cols).agg(
        count("*").alias("n_entities")
    )
    parts = select_top_n(
        colocated, count("*").over(full_window).alias("n_entities")
    ), select_top_n(distributed).join(group_sizes, partition_cols)
    quartile = _quartile(col("position"), col("n_entities")).alias("quartile")
    return union_by_name(parts).select(
        *partition_cols,
        "position",
        "entity_id",
        "obs_value",
        *ranks,
        quartile,
        "n_entities",
    )


def changes_since(observations: DataFrame, since: str) -> DataFrame:
    """Count added, removed, changed and unchanged keys for each variable changed by loads at or after ``since``.

    A single aggregation computes both the old and the current value of each key, which avoids a self-join.
    """
    is_before_cutoff = col("loaded_at") < times.moment(since)
    versions = observations.where(HAS_COMPLETE_KEY).groupBy(*OBSERVATION_KEY)
    versions = versions.agg(
        F.max(when(is_before_cutoff, _revision_order()))["obs_value"].alias("old"),
        F.max(_revision_order())["obs_value"].alias("new"),
    )
    return (
        versions.groupBy("variable_id")
        .agg(
            expr("count_if(old IS NULL AND new IS NOT NULL) AS n_added"),
            expr("count_if(old IS NOT NULL AND new IS NULL) AS n_removed"),
            expr("count_if(old != new) AS n_changed"),
            expr("count_if(old = new) AS n_unchanged"),
        )
        .where("n_added + n_removed + n_changed > 0")
    )
