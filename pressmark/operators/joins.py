"""Join helpers that handle data skew.

A join side is broadcast only if it fits within the session's broadcast threshold. Otherwise, joins
of the editorial tables rely on adaptive query execution (AQE) to split skewed partitions, while
joins of the much larger observations and view log salt their hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from pressmark import scratch
from pressmark.functions.columns import alias_columns, quoted
from pressmark.session import estimate_task_count

Keys = str | Sequence[str]
BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}
# Per-row broadcast overhead in bytes, for the row header and hash table entry.
ROW_OVERHEAD = 32
# Hot keys are salted so that each salt bucket holds at most this fraction of an average task's rows.
HOT_KEY_TASK_FRACTION = 0.25
# Approximate row limit per task in a large join, since sorting narrow rows takes many times their shuffle size.
ROWS_PER_TASK = 2**20
# Hash buckets per task, used when key cardinality is too high to count each key individually.
SLOTS_PER_TASK = 64


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _size_in_memory(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``rows`` in bytes."""

    def payload_size_sql(name: str, dtype: str) -> str:
        if dtype in ("string", "binary"):
            return f"octet_length({name})"
        if dtype == "array<bigint>":
            return f"8 * array_size({name})"
        return f"4 * octet_length(string({name}))" if "<" in dtype else "0"

    column_sizes = (
        f"nvl({payload_size_sql(quoted(name), dtype)}, 0) + 8"
        for name, dtype in rows.dtypes
    )
    return expr(f"nvl(sum({ROW_OVERHEAD} + {' + '.join(column_sizes)}), 0)")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes fit within the session's broadcast threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return size <= int(number) * BYTE_UNITS[unit]


def materialize_side(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize one side of a join and return it with whether it is small enough to broadcast."""
    materialized, metrics = scratch.materialize_with_metrics(
        rows, size=_size_in_memory(rows)
    )
    return materialized, fits_broadcast(rows.sparkSession, metrics["size"])


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits within the threshold."""
    materialized, can_broadcast = materialize_side(rows)
    return broadcast(materialized) if can_broadcast else materialized


def skew_join_condition(keys: Mapping[str, str]) -> Column:
    """Build an equi-join condition that lets AQE split a hot key across tasks. Keys must be non-null on one side.

    AQE splits a skewed partition only if both sides read directly from a shuffle and no downstream
    operator relies on the join's partitioning. Aggregating on the same key before or after a plain
    join silently disables this optimization. Null-safe equality partitions on different
    expressions, so its partitioning is never shared with an aggregation.
    """
    return expr(
        " AND ".join(
            f"{quoted(left)} <=> {quoted(right)}" for left, right in keys.items()
        )
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Inner or left join on shared column names using :func:`skew_join_condition`. Null keys never match."""
    key_aliases = {key: f"_right_{key}" for key in _normalize_keys(on)}
    renamed_right = right.where(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in key_aliases)
    ).withColumnsRenamed(key_aliases)
    return left.join(renamed_right, skew_join_condition(key_aliases), how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(
    facts: DataFrame, keys: list[str], tasks: int
) -> tuple[DataFrame, int]:
    """Return each hot key's hash and salt bucket count as (_key, _parts), along with the row count of ``facts``.

    A hot key exceeds a fixed fraction of a task's rows, so there are at most a few per task.
    """
    key_counts = facts.groupBy(xxhash64(*keys).alias("_key")).count()
    observation = Observation()
    rows_per_task = least(
        key_counts.agg(F.sum("count")).scalar() / tasks, lit(ROWS_PER_TASK)
    )
    num_salts = ceil(col("count") / (rows_per_task * HOT_KEY_TASK_FRACTION)).alias(
        "_parts"
    )
    hot_keys = (
        key_counts.observe(observation, F.sum("count").alias("rows"))
        .select("_key", num_salts)
        .where("_parts > 1")
    )
    return scratch.materialize(hot_keys), observation.get["rows"] or 0


def split_by_hot_keys(rows: DataFrame, on: Keys) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (non-skewed, skewed) DataFrames by key frequency.

    Keys are counted by hash bucket and only hot buckets are broadcast, so the task count bounds both sizes.
    """
    # Overestimate the task count so that load stays balanced when several frequent keys hash to one partition.
    tasks = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*_normalize_keys(on)), lit(tasks * SLOTS_PER_TASK))
    hot_buckets, _ = _find_hot_keys(
        rows.select(bucket.alias("_slot")), ["_slot"], tasks
    )
    hot_buckets = broadcast(hot_buckets)
    is_hot = xxhash64(bucket) == col("_key")
    return rows.join(hot_buckets, is_hot, "left_anti"), rows.join(
        hot_buckets, is_hot, "left_semi"
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Inner or left join a very large fact table to a dimension table with few rows per key.

    A small dimension table is broadcast to avoid shuffling the facts. Otherwise, hot keys are detected by
    counting, their fact rows are salted, and their dimension rows are replicated for every salt value.
    For large joins, the partition count scales with the fact table to keep partition size bounded.
    """
    join_keys = _normalize_keys(on)
    output_columns = [
        *facts.columns,
        *(name for name in dimension.columns if name not in join_keys),
    ]
    dimension, can_broadcast = materialize_side(dimension)
    if can_broadcast:
        return facts.join(broadcast(dimension), join_keys, how).select(*output_columns)

    spark = facts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys, fact_count = _find_hot_keys(facts, join_keys, num_partitions)
    hot_keys = broadcast(hot_keys)
    is_hot = xxhash64(*join_keys) == col("_key")
    num_salts = coalesce("_parts", lit(1))
    # Hash the input partition ID too, to spread exact duplicates. The salt is deterministic across task retries.
    salt = pmod(xxhash64(*facts.columns, spark_partition_id()), num_salts)
    salted_facts = facts.join(hot_keys, is_hot, "left").select(
        *facts.columns, salt.alias("_part")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_part")
    replicated_dimension = dimension.join(hot_keys, is_hot, "left").select(
        *dimension.columns, all_salts
    )
    join_keys = [*join_keys, "_part"]
    if fact_count <= ROWS_PER_TASK * min(
        num_partitions, spark.sparkContext.defaultParallelism
    ):
        return skew_aware_join(
            salted_facts, replicated_dimension, join_keys, how
        ).select(*output_columns)
    num_partitions = max(
        num_partitions, estimate_task_count(spark, fact_count, ROWS_PER_TASK)
    )
    return (
        salted_facts.repartition(num_partitions, *join_keys)
        .join(
            replicated_dimension.repartition(num_partitions, *join_keys), join_keys, how
        )
        .select(*output_columns)
    )


def lookup(rows: DataFrame, dimension: DataFrame, on: Keys) -> DataFrame:
    """Left join ``dimension``, which must have one row per key. Its columns are null for unmatched rows."""
    return skew_aware_join(rows, dimension, on, "left")


def flag_matches(rows: DataFrame, other: DataFrame, on: Keys, flag: str) -> DataFrame:
    """Add a boolean column indicating whether the row's key appears at least once in ``other``."""
    distinct_keys = (
        other.select(*_normalize_keys(on)).distinct().withColumn(flag, lit(True))
    )
    return lookup(rows, distinct_keys, on).withColumn(flag, isnotnull(flag))


def filter_matched(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key appears in ``other``."""
    return skew_aware_join(rows, other.select(*_normalize_keys(on)).distinct(), on)


def filter_unmatched(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key is null or does not appear in ``other``.

    Unlike an anti join, this is not pushed down below the projections of ``rows``, so raw content
    is reduced to the required values before any shuffle.
    """
    return (
        flag_matches(rows, other, on, "_matched").where("NOT _matched").drop("_matched")
    )


def with_counts(rows: DataFrame, key: str, *counts: DataFrame) -> DataFrame:
    """Left join counts, defaulting to 0. Each must be pre-aggregated to one row per key to avoid join fan-out."""
    count_columns = [name for df in counts for name in df.columns if name != key]
    return reduce(lambda acc, df: acc.join(df, key, "left"), counts, rows).fillna(
        0, count_columns
    )


def with_group_totals(rows: DataFrame, by: Keys, **totals: Column) -> DataFrame:
    """Join group-level aggregates onto each row. A window function would put an entire group in one task."""
    rows = scratch.materialize(rows)
    return skew_aware_join(
        rows, rows.groupBy(*_normalize_keys(by)).agg(*alias_columns(totals)), by
    )
