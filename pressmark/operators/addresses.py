"""Find the site addresses that resolve and those that a change breaks. An address is a (kind, slug) pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from pressmark.functions import urls
from pressmark.operators import posts, redirects
from pressmark.operators.filters import published_only
from pressmark.operators.joins import union_by_name
from pressmark.session import run_concurrently
from pressmark.site import Site
from pressmark.sources.tables import Database

ADDRESS_COLUMNS = ["kind", "slug"]
# The tables that determine which addresses resolve.
TABLES = ("posts", "posts_gdocs", "charts", "slug_redirects")


def parse_address(path: str, site: Site) -> list[Column]:
    """Parse a URL path with no leading or trailing slashes into ``kind`` and ``slug`` columns."""
    chart_slug = urls.chart_slug(path, site)
    return [
        when(chart_slug.isNull(), "post").otherwise("chart").alias("kind"),
        coalesce(chart_slug, path).alias("slug"),
    ]


def working(tables: Database) -> DataFrame:
    """Return (kind, slug) for each address that resolves to a chart or published page, directly or via redirects."""
    live_slugs = posts.live_slugs(tables["posts"], tables["posts_gdocs"])
    redirected_slugs = (
        redirects.post_redirect_ends(tables["slug_redirects"], live_slugs)
        .where("status = 'live'")
        .select("slug")
    )
    charts = redirects.chart_slug_targets(tables["charts"], tables["slug_redirects"])
    pages = (
        live_slugs.union(redirected_slugs)
        .distinct()
        .selectExpr("'post' AS kind", "slug")
    )
    return pages.union(charts.selectExpr("'chart' AS kind", "chart_slug AS slug"))


def _address_owners(tables: Database) -> DataFrame:
    """Return (kind, slug, owner) for each chart and published article. ``owner`` identifies the row across versions."""
    return union_by_name(
        [
            tables["charts"].selectExpr(
                "'chart' AS kind", "slug", "'chart ' || chart_id AS owner"
            ),
            published_only(tables["posts"]).selectExpr(
                "'post' AS kind", "slug", "'post ' || post_id AS owner"
            ),
            published_only(tables["posts_gdocs"]).selectExpr(
                "'post' AS kind", "slug", "'gdoc ' || gdoc_id AS owner"
            ),
        ]
    )


def lost(old_db: Database, new_db: Database) -> DataFrame:
    """Return (kind, slug, was_redirect, new_slug) for each address that resolves in ``old_db`` but not in ``new_db``.

    ``new_slug`` is the minimum current slug among the address's former owners.
    """
    old_addresses, new_addresses = run_concurrently(
        old_db["charts"].sparkSession, working, (old_db, new_db)
    )
    slug_mapping = _address_owners(old_db).join(
        _address_owners(new_db).selectExpr("owner", "slug AS new_slug"), "owner", "left"
    )
    direct_addresses = slug_mapping.groupBy(*ADDRESS_COLUMNS).agg(
        lit(False).alias("was_redirect"), F.min("new_slug").alias("new_slug")
    )
    return (
        old_addresses.join(new_addresses, ADDRESS_COLUMNS, "left_anti")
        .join(direct_addresses, ADDRESS_COLUMNS, "left")
        .fillna(True, "was_redirect")
    )
