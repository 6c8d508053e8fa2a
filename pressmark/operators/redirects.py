"""Resolve redirected slugs to their current charts and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, max_by, struct, when

from pressmark.operators import graphs
from pressmark.operators.joins import (
    skew_aware_join,
    flag_matches,
    lookup,
    union_by_name,
)
from pressmark.site import Site

# Maximum length of a redirect chain that still counts as a working link.
MAX_HOPS = 5


def chart_slug_targets(charts: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return one (chart_slug, chart_id, current_slug, via) row per current or former chart slug.

    A current slug takes precedence over a redirect. Ties between charts go to the highest id, and
    ties between redirects go to the latest one whose chart still exists.
    """
    current = charts.selectExpr("chart_id", "slug AS current_slug")
    direct = current.selectExpr(
        "*", "current_slug AS chart_slug", "true AS is_direct", "chart_id AS priority"
    )
    redirected = redirects.where("kind = 'chart' AND chart_id IS NOT NULL").selectExpr(
        "chart_id",
        "slug AS chart_slug",
        "false AS is_direct",
        "redirect_id AS priority",
    )
    candidates = direct.unionByName(
        skew_aware_join(redirected, current, "chart_id")
    ).where("chart_slug IS NOT NULL")
    best_match = F.max(
        struct("is_direct", "priority", "chart_id", "current_slug")
    ).alias("winner")
    return (
        candidates.groupBy("chart_slug")
        .agg(best_match)
        .selectExpr(
            "chart_slug",
            "winner.chart_id",
            "winner.current_slug",
            "IF(winner.is_direct, 'direct', 'redirect') AS via",
        )
    )


def resolve_chart_slugs(
    df: DataFrame, charts: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Add chart_id, current_slug and via (direct, redirect or missing) for each row's ``chart_slug``."""
    return lookup(df, chart_slug_targets(charts, redirects), "chart_slug").fillna(
        "missing", "via"
    )


def post_redirect_ends(
    redirects: DataFrame, live_slugs: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Resolve post redirect chains, returning (slug, status, final_slug, hops) per redirected slug.

    Each slug points to the target of its latest redirect. A chain is ``live`` as soon as it reaches a
    published slug and ``dead`` if it ends at an unpublished one. It is a ``loop``, with null
    final_slug and hops, if it never terminates or exceeds ``max_hops``.
    """
    latest_redirects = (
        redirects.where("kind = 'post' AND to_slug IS NOT NULL")
        .groupBy(col("slug").alias("source"))
        .agg(max_by("to_slug", "redirect_id").alias("target"))
    )
    edges = flag_matches(
        latest_redirects, live_slugs.toDF("target"), "target", "is_goal"
    )
    return graphs.resolve_chains(edges, max_hops).selectExpr(
        "source AS slug",
        "CASE WHEN hops IS NULL THEN 'loop' WHEN is_goal THEN 'live' ELSE 'dead' END AS status",
        "target AS final_slug",
        "hops",
    )


def classify_broken_origins(
    broken_origins: DataFrame, resolved_redirects: DataFrame
) -> DataFrame:
    """Add status (no_slug, redirected or dead), final_slug and hops for each row's ``origin_slug``."""
    live_redirects = resolved_redirects.where("status = 'live'").selectExpr(
        "slug AS origin_slug", "final_slug", "hops"
    )
    status = (
        when(isnull("origin_slug"), "no_slug")
        .when(isnull("hops"), "dead")
        .otherwise("redirected")
    )
    return lookup(broken_origins, live_redirects, "origin_slug").withColumn(
        "status", status
    )


def site_addresses(
    live_slugs: DataFrame, charts: DataFrame, redirects: DataFrame, site: Site
) -> DataFrame:
    """Return one (slug, is_live, has_redirect) row per known URL path of the site.

    Chart paths include the chart prefix. Everything under that prefix is served as a chart, so
    a post whose slug starts with it is unreachable.
    """
    routes = union_by_name(
        [
            live_slugs.selectExpr("'post' AS kind", "slug", "true AS is_live"),
            charts.selectExpr("'chart' AS kind", "slug", "true AS is_live"),
            redirects.selectExpr("kind", "slug", "false AS is_live"),
        ]
    )
    kind, slug = col("kind"), col("slug")
    path = when(kind == "chart", concat(lit(site.chart_prefix), slug))
    path = path.when((kind == "post") & ~slug.startswith(site.chart_prefix), slug)
    return (
        routes.groupBy(path.alias("slug"))
        .agg(
            F.max("is_live").alias("is_live"), (~F.min("is_live")).alias("has_redirect")
        )
        .where("slug IS NOT NULL")
    )
