"""Streaming jobs that aggregate the page view log.

A view may be redelivered at any time, so view ids stay in the state store for deduplication.
State is partitioned by view id, which avoids skew from popular pages or bots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pressmark.functions import times
from pressmark.operators import posts, redirects, sessions, traffic
from pressmark.sources.tables import Database
from pressmark.streaming.job import StreamJob


class DailyPageViews(StreamJob):
    """Counts views per day and page. Views with no timestamp are quarantined; those with no page get a null slug."""

    source = "pageviews"
    schema = "day date, slug string, n_views bigint"
    keys = ("day", "slug")
    partition_by = "pmod(unix_date(day), 4096)"
    usable = "viewed_at IS NOT NULL"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        views_df = traffic.with_slug(stream_df).select(
            "view_id", times.day("viewed_at").alias("day"), "slug"
        )
        return views_df.dropDuplicates(["view_id"])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day", "slug").agg(count("*").alias("n_views"))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("day", "slug").agg(F.sum("n_views").alias("n_views"))


class DeadPageHits(StreamJob):
    """Counts views of slugs that have no page, chart or redirect in the editorial database.

    Counts are stored for every slug, and known slugs are filtered out only at read time. The result therefore
    reflects the current editorial tables, even if pages were published or unpublished after a view arrived.
    """

    source = "pageviews"
    schema = "slug string, n_views bigint, first_viewed_at timestamp_ntz, last_viewed_at timestamp_ntz"
    keys = ("slug",)
    partition_by = "pmod(xxhash64(slug), 64)"

    def __init__(self, db: Database, output: str | None, editorial_db: Database):
        super().__init__(db, output)
        live_slugs_df = posts.live_slugs(
            editorial_db["posts"], editorial_db["posts_gdocs"]
        )
        self._known = redirects.site_addresses(
            live_slugs_df,
            editorial_db["charts"],
            editorial_db["slug_redirects"],
            editorial_db.site,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        views_df = traffic.with_slug(stream_df).where("slug IS NOT NULL")
        return views_df.select("view_id", "viewed_at", "slug").dropDuplicates(
            ["view_id"]
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        hits_df = batch_df.selectExpr(
            "slug",
            "1 AS n_views",
            "viewed_at AS first_viewed_at",
            "viewed_at AS last_viewed_at",
        )
        return self.merge(hits_df)

    def result(self) -> DataFrame:
        return super().result().join(self._known, "slug", "left_anti")

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("slug").agg(
            F.sum("n_views").alias("n_views"),
            F.min("first_viewed_at").alias("first_viewed_at"),
            F.max("last_viewed_at").alias("last_viewed_at"),
        )


class VisitSessions(StreamJob):
    """Sessionizes views per visitor. A session ends after more than 30 minutes of inactivity.

    Sessions are stored as mergeable intervals, so a view that arrives days late can still extend
    its session or merge two sessions. Spark's session windows would drop it at the watermark.
    """

    source = "pageviews"
    schema = (
        "visitor_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "n_views bigint, entry_path string, entry_view_id bigint"
    )
    keys = ("visitor_id",)
    partition_by = "pmod(xxhash64(visitor_id), 1024)"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return sessions.views_to_sessions(stream_df).dropDuplicates(["entry_view_id"])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return sessions.merge_sessions_by_time_bucket(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return sessions.merge_sessions(df)

    def result(self) -> DataFrame:
        return super().result().drop("entry_view_id")
