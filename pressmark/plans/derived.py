"""Derived tables shared by several jobs.

A built snapshot stores the ones that require parsing. They are read from the folder if present
and computed on demand otherwise, so every job also runs on a raw dump.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from pressmark import scratch
from pressmark.catalog import DERIVED, EDITORIAL, VIEWS
from pressmark.functions import urls
from pressmark.functions.columns import evaluate_once
from pressmark.operators import charts, extraction, posts, redirects, statistics
from pressmark.operators.filters import published_only
from pressmark.operators.joins import skew_aware_join, filter_matched
from pressmark.sources.tables import Database

ARTICLE_TABLES = ("posts", "posts_gdocs")


def live_slugs(db: Database) -> DataFrame:
    return posts.live_slugs(db["posts"], db["posts_gdocs"])


def upload_kind(db: Database) -> Column:
    """Classify ``namespace_name`` as ``individual`` uploads or a provider's ``bulk`` imports."""
    is_own_namespace = col("namespace_name") == db.site.own_namespace
    return (
        when(is_own_namespace, "individual")
        .when(~is_own_namespace, "bulk")
        .alias("upload_kind")
    )


def _namespaces(db: Database) -> DataFrame:
    datasets = db["datasets"].where("namespace_name IS NOT NULL")
    return datasets.groupBy("namespace_name", upload_kind(db)).agg(
        count("*").alias("n_datasets")
    )


def _tag_bridge(db: Database, item: str) -> DataFrame:
    return db["tag_links"].where(isnotnull(item)).select(item, "tag_id").distinct()


TABLE_BUILDERS: dict[str, Callable[[Database], DataFrame]] = {
    "post_links": lambda db: extraction.legacy_links(db.for_parsing("posts"), db.site),
    "post_charts": lambda db: extraction.chart_embeds(db.for_parsing("posts"), db.site),
    "posts_unified": lambda db: posts.unify_posts(db["posts"], db["posts_gdocs"]),
    "charts_broken_origin_url": lambda db: charts.broken_origins(
        db["charts"], live_slugs(db), db.site
    ),
    "posts_unified_with_content": lambda db: posts.unify_with_content(
        table(db, "posts"), table(db, "posts_gdocs")
    ),
    "variable_statistics": lambda db: statistics.variable_statistics(db["data_values"]),
    "chart_slug_redirects": lambda db: db["slug_redirects"]
    .where("kind = 'chart'")
    .drop("kind", "to_slug"),
    "namespaces": _namespaces,
    "chart_tags": partial(_tag_bridge, item="chart_id"),
    "dataset_tags": partial(_tag_bridge, item="dataset_id"),
    "post_tags": partial(_tag_bridge, item="post_id"),
}


def table(db: Database, name: str) -> DataFrame:
    """Return a catalog table or view, deriving it if it is not stored. Both article tables include markdown."""
    if name in ARTICLE_TABLES:
        stored = db.as_stored([name]).get(name, db[name])
        return (
            stored
            if "markdown" in stored.columns
            else posts.with_markdown(db.for_parsing(name))
        )
    return (
        TABLE_BUILDERS[name](db)
        if name in TABLE_BUILDERS and name not in db
        else db[name]
    )


def source_tables(db: Database) -> dict[str, DataFrame]:
    """Return the snapshot tables that others are derived from: the articles (with markdown) and the charts."""
    return {
        name: posts.with_markdown(db.for_parsing(name)) for name in ARTICLE_TABLES
    } | {"charts": db["charts"]}


def snapshot_tables(db: Database) -> dict[str, DataFrame]:
    """Return all snapshot tables, most expensive first. Links and embeds share one pass over the HTML."""
    url_tags = scratch.materialize(
        db.for_parsing("posts").select(
            "post_id", extraction.extract_url_tags().alias("tags")
        )
    )
    tables = {
        name: posts.with_markdown(db.for_parsing(name)) for name in ARTICLE_TABLES
    }
    tables["post_links"] = extraction.explode_links(
        url_tags, extraction.extract_links("tags", db.site)
    )
    tables["post_charts"] = extraction.explode_embeds(
        url_tags, extraction.extract_embeds("tags", db.site)
    )
    tables |= {name: TABLE_BUILDERS[name](db) for name in DERIVED if name not in tables}
    return tables | {name: db[name] for name in EDITORIAL if name not in tables}


def relations(db: Database) -> dict[str, DataFrame]:
    """Return the stored tables of a snapshot or public copy, plus the unified posts view if markdown is available."""
    tables = db.as_stored(EDITORIAL | DERIVED | VIEWS)
    if all(
        name in tables and "markdown" in tables[name].columns for name in ARTICLE_TABLES
    ):
        tables["posts_unified_with_content"] = posts.unify_with_content(
            tables["posts"], tables["posts_gdocs"]
        )
    return tables


def resolved_embeds(db: Database) -> DataFrame:
    """Return the chart embeds of legacy posts, with each slug resolved to its chart."""
    return redirects.resolve_chart_slugs(
        table(db, "post_charts"), db["charts"], db["slug_redirects"]
    )


def _with_post_slug(db: Database, df: DataFrame) -> DataFrame:
    """Filter to rows of published legacy posts and replace ``post_id`` with the post's slug."""
    return skew_aware_join(
        df, published_only(db["posts"]).select("post_id", "slug"), "post_id"
    ).drop("post_id")


def _document_links(db: Database) -> DataFrame:
    return extraction.document_links(
        published_only(db.for_parsing("posts_gdocs")), db.site, keep=["slug"]
    )


def published_embeds(db: Database) -> tuple[DataFrame, DataFrame]:
    """Return the chart embeds of published legacy posts and of published documents, each as (slug, chart_slug)."""
    chart_slug = evaluate_once(
        urls.chart_slug(urls.url_slug("url", db.site), db.site)
    ).alias("chart_slug")
    document_embeds = (
        _document_links(db)
        .where("kind = 'chart'")
        .select("slug", chart_slug)
        .where("chart_slug IS NOT NULL")
    )
    return (
        _with_post_slug(db, table(db, "post_charts")).select("slug", "chart_slug"),
        document_embeds,
    )


def internal_links(db: Database) -> DataFrame:
    """Return (slug, to_slug) for each internal link on a live page."""

    def select_internal_links(links: DataFrame, source_column: str) -> DataFrame:
        target = evaluate_once(urls.url_slug("url", db.site)).alias("to_slug")
        return links.where("kind = 'internal_link'").select(source_column, target)

    legacy = _with_post_slug(
        db, select_internal_links(table(db, "post_links"), "post_id")
    )
    return posts.prefer_documents(
        legacy,
        select_internal_links(_document_links(db), "slug"),
        published_only(db["posts_gdocs"]),
    )


def link_graph(db: Database) -> DataFrame:
    """Return (from_slug, to_slug, n_links) for direct links between live pages, excluding self-links."""
    grouped = (
        internal_links(db)
        .where("slug != to_slug")
        .groupBy(col("slug").alias("from_slug"), "to_slug")
    )
    return filter_matched(
        grouped.agg(count("*").alias("n_links")),
        live_slugs(db).toDF("to_slug"),
        "to_slug",
    )


def data_loads(db: Database) -> DataFrame:
    """Count rows per variable and load, returning (variable_id, loaded_at, n_rows)."""
    return (
        db["data_values"]
        .groupBy("variable_id", "loaded_at")
        .agg(count("*").alias("n_rows"))
    )
