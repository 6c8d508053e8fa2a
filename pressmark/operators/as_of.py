"""As-of joins: match each event to the record that was current at its timestamp.

Events and records are unioned into one timeline per key, which replaces a pairwise join with a single sort. Skewed
keys with too many rows for one task are split into time *buckets* at sampled quantiles. Each bucket receives the
last record before it, the first record after it and the running totals, so it can be processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    struct,
    when,
)

from pressmark.functions.columns import alias_columns, quoted
from pressmark.functions.sorted_arrays import count_below
from pressmark.scratch import materialize, materialize_with_metrics

# Lower bound on the target bucket size, which is otherwise a fixed fraction of the average rows per task.
ROWS_PER_BUCKET = 200
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 20


def _to_timeline(
    df: DataFrame, join_keys: Sequence[str], time_col: str, *columns: Column | str
) -> DataFrame:
    """Project to (key, time, ...). ``time`` is null for rows that cannot match because of a null join key or time."""
    key_cols = [col(quoted(name)) for name in join_keys]
    has_key = array_min(array(*(key_col.isNotNull() for key_col in key_cols)))
    return df.select(
        struct(*key_cols).alias("key"),
        when(has_key, col(quoted(time_col))).alias("time"),
        *columns,
    )


def _assign_buckets(timeline: DataFrame, bucket_rows: float, strict: bool) -> DataFrame:
    """Add ``bucket`` and ``last_bucket`` columns, which are null for keys that do not need splitting.

    A timestamp with very many events may span several buckets. Its events are salted across all of them, and a
    record at that timestamp goes to the first (the last if ``strict``) to preserve its order relative to them.
    """
    step = min(SAMPLES_PER_BUCKET, int(bucket_rows))
    quantiles = expr(
        f"filter(sort_array(collect_list(time)), (time, rank) -> (rank + 1) % {step} = 0) AS cuts"
    )
    sampled = timeline.select("key", "time").sample(step / bucket_rows, seed=0)
    # Small enough to broadcast: across all keys there is about one boundary per bucket, or a few per task.
    boundaries = broadcast(
        materialize(sampled.groupBy("key").agg(quantiles).where("size(cuts) > 0"))
    )
    min_bucket = count_below("cuts", "time")
    max_bucket = count_below("cuts", "time", inclusive=True)
    salted_bucket = min_bucket + col("serial") % (max_bucket - min_bucket + 1)
    bucket = when(isnotnull("event"), salted_bucket).otherwise(
        max_bucket if strict else min_bucket
    )
    joined = timeline.join(boundaries, "key", "left")
    return joined.withColumns(
        {"bucket": bucket, "last_bucket": array_size("cuts")}
    ).drop("cuts")


def _with_boundary_records(timeline: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Copy the nearest preceding and following records into each bucket. The preceding one holds the running totals."""
    boundary_aggs = (
        expr(f"{agg_func}(struct(time, record)) AS {name}")
        for agg_func, name in (("min", "first"), ("max", "last"))
    )
    records_by_bucket = timeline.where("event IS NULL AND bucket IS NOT NULL").groupBy(
        "key", "bucket", "last_bucket"
    )
    bucket_window = Window.partitionBy("key").orderBy("bucket")
    bucket_summary = records_by_bucket.agg(
        *boundary_aggs, *(F.sum(name).alias(name) for name in total_cols)
    ).withColumns(
        {
            "previous": lag("bucket", default=0).over(bucket_window),
            "next": coalesce(lead("bucket").over(bucket_window), "last_bucket"),
            **{name: F.sum(name).over(bucket_window) for name in total_cols},
        }
    )
    following_buckets = expr("explode(sequence(bucket + 1, next)) AS bucket")
    preceding_buckets = expr("explode(sequence(previous, bucket - 1)) AS bucket")
    boundary_records = bucket_summary.where("bucket < next").select(
        "key", following_buckets, "last.*", *total_cols
    )
    boundary_records = boundary_records.unionByName(
        bucket_summary.where("previous < bucket").select(
            "key", preceding_buckets, "first.*"
        ),
        True,
    )
    return timeline.unionByName(boundary_records, allowMissingColumns=True)


def as_of_join(
    events: DataFrame,
    records: DataFrame,
    on: str | Sequence[str],
    event_time_col: str,
    valid_from_col: str,
    totals: Sequence[str] = (),
    strict: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Join each event to the nearest records in time with the same key, as the structs ``current`` and ``next``.

    ``current`` is the latest record whose ``valid_from_col`` is at or before the event's ``event_time_col``
    (strictly before if ``strict``), and ``next`` is the earliest remaining record. Ties on time are broken by taking
    the greatest record, comparing columns in order. For each column in ``totals``, ``total_NAME`` is its running
    total over all records up to ``current``. These columns are null if there is no such record, or if the event has
    a null key or time. Records with a null key or time are ignored. ``rows_per_bucket`` does not affect the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    total_cols = {f"total_{name}": col(quoted(name)) for name in totals}
    if conflicting_cols := {"current", "next", *total_cols} & set(events.columns):
        raise ValueError(
            f"the events already have a column {', '.join(sorted(conflicting_cols))}"
        )

    record_timeline = _to_timeline(
        records,
        join_keys,
        valid_from_col,
        struct("*").alias("record"),
        *alias_columns(total_cols),
    )
    deduped_records = record_timeline.where("time IS NOT NULL").groupBy("key", "time")
    deduped_records = deduped_records.agg(
        F.max("record").alias("record"),
        *(F.sum(name).alias(name) for name in total_cols),
    )
    event_timeline = _to_timeline(
        events,
        join_keys,
        event_time_col,
        struct("*").alias("event"),
        monotonically_increasing_id().alias("serial"),
    )
    combined, metrics = materialize_with_metrics(
        event_timeline.unionByName(deduped_records, allowMissingColumns=True),
        size=count("*"),
    )

    timeline = combined.where("time IS NOT NULL")
    partition_cols = ["key"]
    if metrics["size"] > rows_per_bucket:
        n_buckets = BUCKETS_PER_TASK * int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        bucketed = _assign_buckets(
            timeline, max(rows_per_bucket, metrics["size"] / n_buckets), strict
        )
        timeline = _with_boundary_records(bucketed, list(total_cols))
        partition_cols = ["key", "bucket"]

    tie_breaker = isnull("event") == strict
    running_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Spark recomputes an unbounded-following frame for every row, so look ahead by reversing the sort order instead.
    past_window = running_window.orderBy("time", tie_breaker)
    future_window = running_window.orderBy(desc("time"), tie_breaker.desc())
    nearest_record = last("record", ignorenulls=True)
    output_cols = {
        "current": nearest_record.over(past_window),
        "next": nearest_record.over(future_window),
    }
    output_cols |= {name: F.sum(name).over(past_window) for name in total_cols}
    matched = (
        timeline.withColumns(output_cols)
        .where("event IS NOT NULL")
        .select("event", *output_cols)
    )
    unmatched = combined.where("time IS NULL").select("event")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        "event.*", *output_cols
    )


def validity_intervals(
    records: DataFrame,
    on: str | Sequence[str],
    valid_from_col: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add ``valid_until`` (the key's next later timestamp, or null) and the running ``totals`` to each record."""
    joined = as_of_join(records, records, on, valid_from_col, valid_from_col, totals)
    return joined.withColumn("valid_until", col("next")[valid_from_col]).drop(
        "current", "next"
    )
