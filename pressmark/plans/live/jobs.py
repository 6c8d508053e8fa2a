"""Streaming jobs that read a folder's tables and incrementally update a table under ``output``.

Without an ``interval``, a job processes the available files and exits, so a scheduler can run it; the
next run with the same ``output`` resumes from there. With an interval, such as "1 minute", it runs
until stopped. Without an ``output`` it runs once, writing to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressmark.sources.tables import Database, register_views
from pressmark.streaming.posts import LiveArticles, LivePosts
from pressmark.streaming.values import CurrentValues, LiveVariableStatistics
from pressmark.streaming.views import DailyPageViews, DeadPageHits, VisitSessions


def stream_daily_page_views(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate the page view stream into view counts per day and page."""
    return DailyPageViews(Database(spark, folder), output).run(interval)


def stream_dead_page_hits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
    editorial_folder: str | None = None,
) -> DataFrame:
    """Monitor the page view stream for hits on URLs that match no page, chart or redirect."""
    return DeadPageHits(
        Database(spark, folder), output, Database(spark, editorial_folder or folder)
    ).run(interval)


def stream_visit_sessions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize the page view stream by visitor."""
    return VisitSessions(Database(spark, folder), output).run(interval)


def merge_data_values(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert incoming observations, replacing existing values with their revisions."""
    return CurrentValues(Database(spark, folder), output).run(interval)


def stream_variable_statistics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update variable statistics, so new variables do not have to wait for a batch run."""
    return LiveVariableStatistics(Database(spark, folder), output).run(interval)


def stream_posts_unified(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the unified posts as posts arrive from both publishing systems."""
    return LivePosts(Database(spark, folder), output).run(interval)


def stream_article_revisions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply incoming updates and deletes to the articles, their markdown and their derived tables.

    The current posts, posts_gdocs, post_links, post_charts and posts_unified are written as a version under
    ``OUTPUT/snapshots`` for other jobs to read. They are also registered as SQL views after the run.
    """
    job = LiveArticles(Database(spark, folder), output)
    articles = job.run(interval)
    register_views(job.snapshot().as_stored())
    return articles
