"""Traffic analytics jobs. All jobs count duplicate pageview events only once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from pressmark import scratch
from pressmark.functions import urls
from pressmark.functions.columns import evaluate_once
from pressmark.operators import addresses, posts, redirects, traffic
from pressmark.operators.filters import published_only
from pressmark.operators.joins import lookup, salted_join, with_counts, filter_unmatched
from pressmark.operators.spellings import FuzzyMatcher
from pressmark.plans import derived
from pressmark.sources.tables import Database
from pressmark.sources.updates import later_state


def cross_database_post_traffic(
    spark: SparkSession, folder: str, analytics_folder: str | None = None
) -> DataFrame:
    """Join two databases to get the view count, unique visitors and last view time of each published page.

    The tables remain attached as ``editorial`` and ``analytics`` for later SQL queries, in this session only.
    """
    Database(spark, folder).attach("editorial", derived.ARTICLE_TABLES)
    Database(spark, analytics_folder or folder).attach("analytics", ["pageviews"])
    pages_df = posts.unify_posts(
        spark.table("`editorial.posts`"), spark.table("`editorial.posts_gdocs`")
    )
    per_slug = traffic.with_slug(spark.table("`analytics.pageviews`")).groupBy("slug")
    per_slug = per_slug.agg(
        count_distinct("view_id").alias("n_views"),
        count_distinct("visitor_id").alias("n_visitors"),
        F.max("viewed_at").alias("last_viewed_at"),
    )
    return lookup(
        pages_df.select(*posts.POST_KEY, "slug", "title"), per_slug, "slug"
    ).fillna(0, ["n_views", "n_visitors"])


def chart_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute pageviews to charts, including views redirected from old slugs."""
    db = Database(spark, folder)
    chart_slug = evaluate_once(
        urls.chart_slug(urls.path_slug("page_path"), db.site)
    ).alias("chart_slug")
    views_df = (
        db["pageviews"]
        .select("view_id", "visitor_id", chart_slug)
        .where("chart_slug IS NOT NULL")
    )
    joined_df = salted_join(
        views_df,
        redirects.chart_slug_targets(db["charts"], db["slug_redirects"]),
        "chart_slug",
    )
    counts_df = joined_df.groupBy("chart_id").agg(
        count_distinct("view_id").alias("n_views"),
        expr("count(DISTINCT view_id) FILTER (WHERE via = 'redirect') AS n_redirected"),
        count_distinct("visitor_id").alias("n_visitors"),
    )
    return with_counts(db["charts"].select("chart_id"), "chart_id", counts_df)


def redirect_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count views of each URL that resolves only through a redirect, to identify redirects that can be removed."""
    db = Database(spark, folder)
    slugs_df = redirects.site_addresses(
        derived.live_slugs(db), db["charts"], db["slug_redirects"], db.site
    )
    per_slug = traffic.with_slug(db["pageviews"]).groupBy("slug")
    per_slug = per_slug.agg(
        count_distinct("view_id").alias("n_views"),
        F.max("viewed_at").alias("last_viewed_at"),
    )
    return (
        slugs_df.where("NOT is_live")
        .select("slug")
        .join(per_slug, "slug", "left")
        .fillna(0, "n_views")
    )


def suggest_redirects(spark: SparkSession, folder: str, distance: int = 2) -> DataFrame:
    """List requested slugs that do not resolve, each with its view count and closest live slug.

    ``n_close`` counts live slugs within ``distance`` edits; the suggestion is null if there are none.
    """
    db = Database(spark, folder)
    known_df = redirects.site_addresses(
        derived.live_slugs(db), db["charts"], db["slug_redirects"], db.site
    )
    requested_df = traffic.views_per_slug(db["pageviews"])
    missing_df = scratch.materialize(
        filter_unmatched(requested_df, known_df, "slug").toDF("term", "n_views")
    )
    matches_df = FuzzyMatcher(
        missing_df, known_df.where("is_live").selectExpr("slug AS candidate"), distance
    ).closest()
    return missing_df.join(matches_df, "term").toDF(
        "slug", "n_views", "suggested_slug", "distance", "n_close"
    )


def lost_addresses(
    spark: SparkSession,
    folder: str,
    later_folder: str | None = None,
    analytics_folder: str | None = None,
) -> DataFrame:
    """Find URLs broken by a later snapshot, with their view counts and suggested redirect targets.

    If ``later_folder`` is omitted, the later snapshot is ``folder`` with its updates applied.
    """
    db = Database(spark, folder)
    broken_df = addresses.lost(
        db,
        (
            Database(spark, later_folder)
            if later_folder
            else later_state(db, addresses.TABLES)
        ),
    )
    per_slug = traffic.with_slug(
        Database(spark, analytics_folder or folder)["pageviews"]
    ).groupBy("slug")
    per_slug = per_slug.agg(count_distinct("view_id").alias("n_views"))
    requested_df = per_slug.select(*addresses.parse_address("slug", db.site), "n_views")
    return broken_df.join(requested_df, addresses.ADDRESS_COLUMNS, "left").fillna(
        0, "n_views"
    )


def link_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Count clicks on each link between published pages, based on pageview referrers."""
    db = Database(spark, folder)
    referrer_slug = evaluate_once(urls.url_slug("referrer", db.site)).alias("from_slug")
    transitions_df = db["pageviews"].select(
        "view_id", referrer_slug, urls.path_slug("page_path").alias("to_slug")
    )
    per_link = transitions_df.where("from_slug != to_slug").groupBy(
        "from_slug", "to_slug"
    )
    per_link = per_link.agg(count_distinct("view_id").alias("n_clicks"))
    return (
        derived.link_graph(db)
        .join(per_link, ["from_slug", "to_slug"], "left")
        .fillna(0, "n_clicks")
    )


def chart_series(spark: SparkSession, folder: str, by: str = "device") -> DataFrame:
    """Aggregate pageviews by week for a line chart, with one series per value of ``by``."""
    return traffic.weekly_series(Database(spark, folder)["pageviews"], by)


def launch_week_views(spark: SparkSession, folder: str, hours: int = 168) -> DataFrame:
    """Compute each published document's share of site traffic in the first ``hours`` hours after publication."""
    db = Database(spark, folder)
    start = col("published_at")
    docs_df = published_only(db["posts_gdocs"]).where(start.isNotNull())
    windows_df = docs_df.select(
        "gdoc_id",
        "slug",
        start.alias("start"),
        (start + timedelta(hours=hours)).alias("end"),
    )
    return traffic.launch_shares(windows_df, db["pageviews"], "gdoc_id")


def approx_page_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and all-time unique visitors for each page."""
    return traffic.approximate_visitors(Database(spark, folder)["pageviews"])
