"""Unified view of the posts from both publishing systems.

A *legacy post* is a row of ``posts`` and a *document* is a row of ``posts_gdocs``. The *live* posts
are those visible to readers: the published documents, and the published legacy posts whose slug
is not used by a published document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from pressmark.functions import documents, markdown, markup
from pressmark.operators.filters import published_only
from pressmark.operators.joins import filter_unmatched

POST_KEY = ("wordpress_id", "gdoc_id")
UNIFIED_COLUMNS = ("slug", "title", "post_type", *POST_KEY)

# Maps legacy_kind values to post types.
LEGACY_TYPES = {"entry": "linear-topic-page", "about": "about-page"}
DEFAULT_TYPE = "article"


def legacy_post_type(
    type_mapping: Mapping[str, str] = LEGACY_TYPES, default: str = DEFAULT_TYPE
) -> Column:
    """Map a legacy post's ``legacy_kind`` to the new system's post type."""
    kind = col("legacy_kind")
    return coalesce(
        *(when(kind == old, new) for old, new in type_mapping.items()), lit(default)
    )


def legacy_rows(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project legacy posts to the unified schema, followed by ``extra_cols``."""
    id_cols = col("post_id").alias("wordpress_id"), expr(
        "CAST(NULL AS STRING) AS gdoc_id"
    )
    return posts.select(
        "slug", "title", legacy_post_type().alias("post_type"), *id_cols, *extra_cols
    )


def document_rows(gdocs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project documents to the unified schema, followed by ``extra_cols``."""
    return gdocs.select(
        "slug",
        "title",
        "post_type",
        expr("CAST(NULL AS BIGINT) AS wordpress_id"),
        "gdoc_id",
        *extra_cols,
    )


def prefer_documents(
    legacy: DataFrame, docs: DataFrame, overriding_slugs: DataFrame
) -> DataFrame:
    """Union ``docs`` with the rows of ``legacy`` whose slug is not in ``overriding_slugs``."""
    return docs.unionByName(filter_unmatched(legacy, overriding_slugs, "slug"))


def unify_posts(posts: DataFrame, gdocs: DataFrame) -> DataFrame:
    """Return the live posts in the unified schema. Exactly one of the two ids is set in each row."""
    posts = published_only(posts)
    gdocs = published_only(gdocs)
    return prefer_documents(legacy_rows(posts), document_rows(gdocs), gdocs)


def live_slugs(posts: DataFrame, gdocs: DataFrame) -> DataFrame:
    """Return the distinct non-null slugs of published legacy posts and documents."""
    slugs = (
        published_only(posts).select("slug").union(published_only(gdocs).select("slug"))
    )
    return slugs.where("slug IS NOT NULL").distinct()


def with_markdown(df: DataFrame) -> DataFrame:
    """Add a searchable ``markdown`` copy of the content to legacy posts or documents."""
    if "content_html" in df.columns:
        return df.withColumn("markdown", markdown.html_markdown("content_html"))
    return df.withColumn("markdown", documents.blocks_markdown("content_json"))


def unify_with_content(posts: DataFrame, gdocs: DataFrame) -> DataFrame:
    """Return the live posts with ``archieml`` and ``markdown``. Both inputs must have a ``markdown`` column.

    Content is selected before the union, which avoids a join on the ids, one of which is always null.
    """
    posts = published_only(posts)
    gdocs = published_only(gdocs)
    return prefer_documents(
        legacy_rows(posts, expr("CAST(NULL AS STRING) AS archieml"), "markdown"),
        document_rows(gdocs, col("content_json").alias("archieml"), "markdown"),
        gdocs,
    )


def legacy_prose(posts: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project legacy posts to the unified schema and add their visible text as ``prose``."""
    return legacy_rows(posts, markup.prose("content_html").alias("prose"), *extra_cols)


def document_prose(gdocs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project documents to the unified schema and add their visible text as ``prose``."""
    return document_rows(
        gdocs, documents.prose("content_json").alias("prose"), *extra_cols
    )


def scan_live_prose(
    posts: DataFrame, gdocs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-wise ``transform`` to the prose of the live posts. It must preserve ``slug``.

    The transform runs before superseded legacy posts are removed, so the join only processes its
    output and the full text is never shuffled.
    """
    posts = published_only(posts)
    gdocs = published_only(gdocs)
    return prefer_documents(
        transform(legacy_prose(posts)), transform(document_prose(gdocs)), gdocs
    )


def slug_usage(posts: DataFrame, gdocs: DataFrame) -> DataFrame:
    """Compute n_legacy, n_documents, n_published_documents and last_updated_at per slug, including null."""
    legacy = posts.selectExpr("slug", "updated_at", "published", "false AS is_document")
    docs = gdocs.selectExpr("slug", "updated_at", "published", "true AS is_document")
    is_document = col("is_document")
    return (
        legacy.union(docs)
        .groupBy("slug")
        .agg(
            count_if(~is_document).alias("n_legacy"),
            count_if(is_document).alias("n_documents"),
            count_if(is_document & col("published")).alias("n_published_documents"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )
