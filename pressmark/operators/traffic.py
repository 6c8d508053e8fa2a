"""Page view aggregations. Rows with the same ``view_id`` are duplicates and are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    when,
)

from pressmark import scratch
from pressmark.functions import times, urls
from pressmark.operators.joins import ROWS_PER_TASK, salted_join
from pressmark.operators.spans import count_in_spans
from pressmark.session import estimate_task_count

# Sentinel slug for site-wide totals. It cannot collide, because no view's slug starts with a slash.
SITE_TOTAL_SLUG = "/"


def with_slug(views: DataFrame) -> DataFrame:
    return views.withColumn("slug", urls.path_slug("page_path"))


def views_per_slug(views: DataFrame) -> DataFrame:
    """Return (slug, n_views). Duplicates are rare, so they are dropped only after repartitioning to bound task size."""
    num_partitions = estimate_task_count(
        views.sparkSession, views.count(), ROWS_PER_TASK
    )
    repartitioned = (
        with_slug(views)
        .select("slug", "view_id")
        .repartition(num_partitions, "slug", "view_id")
    )
    return repartitioned.groupBy("slug").agg(count_distinct("view_id").alias("n_views"))


def weekly_series(views: DataFrame, series_column: str) -> DataFrame:
    """Return (week, series, n_views) for a line chart, filling the missing weeks of each series with 0."""
    series = coalesce(col(series_column).cast("string"), lit("unknown"))
    counts = scratch.materialize(
        views.where("viewed_at IS NOT NULL")
        .groupBy(times.week("viewed_at").alias("week"), series.alias("series"))
        .agg(count_distinct("view_id").alias("n_views"))
    )
    weeks = counts.selectExpr(
        "sequence(min(week), max(week), INTERVAL 7 DAYS)"
    ).scalar()
    zero_counts = (
        counts.select("series")
        .distinct()
        .select(explode(weeks).alias("week"), "series", lit(0).alias("n_views"))
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("week", "series")
        .agg(F.sum("n_views").alias("n_views"))
    )


def approximate_visitors(views: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate monthly and all-time unique visitors with HyperLogLog, as (slug, period, n_visitors).

    The all-time estimate merges the monthly sketches, so the log is scanned once. The standard error
    is about ``2 ** (-precision / 2)``, and small counts are nearly exact.
    """
    monthly = (
        with_slug(views)
        .where("slug IS NOT NULL AND viewed_at IS NOT NULL")
        .groupBy("slug", times.period("viewed_at", "month").alias("month"))
        .agg(hll_sketch_agg("visitor_id", precision).alias("sketch"))
    )
    periods = monthly.select(
        "slug", explode(array("month", lit("all"))).alias("period"), "sketch"
    )
    return periods.groupBy("slug", "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_visitors")
    )


def launch_shares(launches: DataFrame, views: DataFrame, key: str) -> DataFrame:
    """Return (key, own_views, site_views, share) for each launch window (key, slug, start, end).

    Page and site-wide views are counted in one pass by treating the site as an additional slug.
    """
    dated_views = (
        with_slug(views)
        .where("viewed_at IS NOT NULL")
        .selectExpr("view_id", "slug", "viewed_at AS at")
    )
    # Count a view for its page only between that page's earliest launch start and latest launch end.
    launch_bounds = launches.groupBy("slug").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    events = (
        salted_join(dated_views, launch_bounds, "slug", "left")
        .selectExpr("view_id", "at", "IF(at >= start AND at < end, slug, NULL) AS page")
        .distinct()
        .select(explode(array(lit(SITE_TOTAL_SLUG), "page")).alias("slug"), "at")
        .where("slug IS NOT NULL")
    )

    is_site = col("slug") == SITE_TOTAL_SLUG
    spans = launches.where(~is_site).union(
        launches.withColumn("slug", lit(SITE_TOTAL_SLUG))
    )
    return (
        count_in_spans(events, spans, "slug")
        .groupBy(key)
        .agg(
            F.sum(when(is_site, 0).otherwise(col("n"))).alias("own_views"),
            F.sum(when(is_site, col("n"))).alias("site_views"),
        )
        .withColumn("share", try_divide("own_views", "site_views"))
    )
