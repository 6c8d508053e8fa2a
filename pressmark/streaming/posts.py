"""Streaming jobs that ingest posts and their revisions from both publishing systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, isnull, lit, when

from pressmark.catalog import DERIVED, EDITORIAL
from pressmark.functions import documents, markdown
from pressmark.functions.columns import evaluate_once
from pressmark.operators import extraction, posts
from pressmark.operators.filters import published_only
from pressmark.operators.joins import flag_matches
from pressmark.operators.statistics import latest_per_key
from pressmark.sources.tables import Database, write_tables
from pressmark.sources.versions import Versions
from pressmark.streaming.job import StreamJob
from pressmark.streaming.landing import LandingSource


class LivePosts(StreamJob):
    """Maintains the ``posts_unified`` table.

    The stored table is the only state. A legacy row is removed by the batch that contains its
    published document, and is never inserted if the document arrived at any earlier time.
    """

    schema = DERIVED["posts_unified"].ddl
    keys = ("slug",)
    partition_by = "pmod(xxhash64(slug), 64)"

    def arrivals(self, landing: LandingSource) -> DataFrame:
        legacy_df, gdocs_df = (
            published_only(landing.stream(table)) for table in ("posts", "posts_gdocs")
        )
        return posts.legacy_rows(legacy_df).unionByName(posts.document_rows(gdocs_df))

    def merge(self, df: DataFrame) -> DataFrame:
        gdocs_df = df.where("gdoc_id IS NOT NULL")
        return posts.prefer_documents(df.where("gdoc_id IS NULL"), gdocs_df, gdocs_df)


def _articles(legacy_df: DataFrame, gdocs_df: DataFrame) -> DataFrame:
    return legacy_df.withColumnRenamed("post_id", "wordpress_id").unionByName(
        gdocs_df, allowMissingColumns=True
    )


class LiveArticles(StreamJob):
    """Maintains the latest revision of each article from both systems, with its markdown, links and embeds.

    All derived data is stored in the article's own row, so a revision replaces it atomically and the five tables
    stay consistent. A deleted article keeps a tombstone row, so that an older, late-arriving revision cannot
    restore it. For downstream jobs, the tables are written as a versioned snapshot under ``OUTPUT/snapshots``
    every ``snapshot_every`` batches and when the stream ends.
    """

    schema = (
        "wordpress_id bigint, gdoc_id string, revision_id bigint, deleted boolean, slug string, title string, "
        "legacy_kind string, post_type string, published boolean, user_id bigint, published_at timestamp_ntz, "
        "updated_at timestamp_ntz, content_html string, content_json string, markdown string, "
        "links array<struct<kind: string, url: string>>, embeds array<string>"
    )
    keys = posts.POST_KEY
    partition_by = "pmod(xxhash64(wordpress_id, gdoc_id), 1024)"
    first_batch = 1
    snapshot_every = 32

    def __init__(self, db: Database, output: str | None = None):
        super().__init__(db, output)
        self._site = db.site
        if not self.table.exists():
            revision_defaults = {
                "revision_id": lit(None).cast("bigint"),
                "deleted": lit(False),
            }
            initial_df = _articles(
                db.for_parsing("posts"), db.for_parsing("posts_gdocs")
            ).withColumns(revision_defaults)
            self.table.replace(0, self._derive(initial_df))

    def _derive(self, articles_df: DataFrame) -> DataFrame:
        derived_cols = {
            "markdown": coalesce(
                markdown.html_markdown("content_html"),
                documents.blocks_markdown("content_json"),
            ),
            "links": extraction.extract_links("tags", self._site),
            "embeds": extraction.extract_embeds("tags", self._site),
        }
        return (
            articles_df.withColumn("tags", evaluate_once(extraction.extract_url_tags()))
            .withColumns(derived_cols)
            .drop("tags")
        )

    def arrivals(self, landing: LandingSource) -> DataFrame:
        return _articles(
            landing.stream("posts_revisions"), landing.stream("posts_gdocs_revisions")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return self._derive(self.merge(batch_df))

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, "revision_id")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(batch_df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot()

    def snapshot(self) -> Database:
        """Return a snapshot of the five tables as of the last committed batch.

        Each snapshot is written only once, to a folder that any job can read.
        """
        versions = Versions(self.spark, f"{self.output}/snapshots")
        last_batch_id = self.table.next_batch() - 1
        if not (version := versions.get(last_batch_id)):
            with versions.writing(last_batch_id) as version:
                written_tables = write_tables(self.spark, self.tables(), version.folder)
                # Each written table holds one system's articles, already merged with their revisions.
                unified_df = posts.unify_posts(
                    written_tables["posts"], written_tables["posts_gdocs"]
                )
                write_tables(self.spark, {"posts_unified": unified_df}, version.folder)
        return Database(self.spark, version.folder)

    def tables(self) -> dict[str, DataFrame]:
        """Return the two article tables and the link and embed tables, as stored in a snapshot."""
        current_df = self.table.read().where("NOT deleted")
        legacy_df = current_df.where("gdoc_id IS NULL").withColumnRenamed(
            "wordpress_id", "post_id"
        )
        gdocs_df = current_df.where("gdoc_id IS NOT NULL")
        return {
            "posts": legacy_df.select(*EDITORIAL["posts"].columns, "markdown"),
            "posts_gdocs": gdocs_df.select(
                *EDITORIAL["posts_gdocs"].columns, "markdown"
            ),
            "post_links": extraction.explode_links(legacy_df, col("links")),
            "post_charts": extraction.explode_embeds(legacy_df, col("embeds")),
        }

    def result(self) -> DataFrame:
        """Return one row per article with its live status, link and embed counts, and markdown.

        The slugs of published documents are read from the :meth:`snapshot`, which is written if it is missing.
        """
        current_df = self.table.read().where("NOT deleted")
        is_legacy = isnull("gdoc_id")
        count_cols = {
            f"n_{name}": coalesce(array_size(name), lit(0)).cast("bigint")
            for name in ("links", "embeds")
        }
        counts_df = current_df.withColumns(
            {name: when(is_legacy, count) for name, count in count_cols.items()}
        )
        flagged_df = flag_matches(
            counts_df,
            published_only(self.snapshot()["posts_gdocs"]),
            "slug",
            "is_taken",
        )
        is_live = col("published").eqNullSafe(True) & ~(is_legacy & col("is_taken"))
        return flagged_df.select(
            *self.keys,
            "revision_id",
            "slug",
            "title",
            is_live.alias("is_live"),
            *count_cols,
            "markdown",
        )
