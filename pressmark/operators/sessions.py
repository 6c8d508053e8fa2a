"""Sessionization of page views. Sessions are intervals that can be merged repeatedly and in any order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from pressmark.functions import times

SESSION_GAP = timedelta(minutes=30)


def views_to_sessions(views: DataFrame) -> DataFrame:
    """Convert each view with a non-null visitor and timestamp to a single-view session for :func:`merge_sessions`."""
    return views.where("visitor_id IS NOT NULL AND viewed_at IS NOT NULL").selectExpr(
        "visitor_id",
        "viewed_at AS started_at",
        "viewed_at AS ended_at",
        "1L AS n_views",
        "page_path AS entry_path",
        "view_id AS entry_view_id",
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate sessions into one per visitor and ``group_key``."""
    merged = sessions.withColumn("group", group_key).groupBy("visitor_id", "group")
    merged = merged.agg(
        F.min(struct("started_at", "entry_view_id", "entry_path")).alias("first"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_views").alias("n_views"),
    )
    return merged.select(
        "visitor_id",
        "first.started_at",
        "ended_at",
        "n_views",
        "first.entry_path",
        "first.entry_view_id",
    )


def merge_sessions_by_time_bucket(
    sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge a visitor's sessions that start in the same fixed time bucket of length ``gap``.

    These always belong to one session, regardless of later data. As a plain aggregation, this
    reduces a bot's views to 48 rows a day (at the default gap) before any shuffle.
    """
    return _aggregate_sessions(
        sessions,
        times.time_bucket_start(
            times.epoch_micros("started_at"), gap // timedelta(microseconds=1)
        ),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge a visitor's sessions that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at")
    max_prev_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = merge_sessions_by_time_bucket(sessions, gap).withColumn(
        "is_new", col("started_at") > max_prev_end + gap
    )
    return _aggregate_sessions(bucketed, count_if("is_new").over(visitor_window))
