"""Jobs that find redirected and broken links and analyze the site's link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from pressmark.functions import urls
from pressmark.functions.columns import alias_columns, evaluate_once, quoted
from pressmark.operators import addresses, charts, extraction, graphs, posts, redirects
from pressmark.operators.cycles import strongly_connected_components
from pressmark.operators.filters import published_only
from pressmark.operators.joins import (
    skew_aware_join,
    lookup,
    union_by_name,
    with_group_totals,
    filter_matched,
    filter_unmatched,
)
from pressmark.operators.spellings import FuzzyMatcher
from pressmark.plans import derived
from pressmark.sources.tables import Database, store
from pressmark.sources.updates import later_state

HUB_TYPES = ("homepage", "topic-page")


def _chart_origins(db: Database) -> DataFrame:
    return charts.with_origin_state(db["charts"], derived.live_slugs(db), db.site)


def url_to_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the target page slug for each chart that has an origin URL."""
    db = Database(spark, folder)
    on_site = urls.is_on_site("origin_url", db.site).alias("on_site")
    return charts.with_origin(db["charts"], db.site).select(
        "chart_id", "origin_url", on_site, col("origin_slug").alias("slug")
    )


def charts_broken_origin_url(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the charts whose origin URL matches no published page, even if it resolves through a redirect."""
    db = Database(spark, folder)
    return store(
        charts.broken_origins(db["charts"], derived.live_slugs(db), db.site),
        "charts_broken_origin_url",
        output,
    )


def related_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Group charts by their published origin page, which is how the site defines related charts."""
    live_origins = (
        _chart_origins(Database(spark, folder))
        .where("is_live")
        .selectExpr("chart_id", "origin_slug AS post_slug")
    )
    return with_group_totals(live_origins, "post_slug", n_charts=count("*"))


def triage_broken_origins(
    spark: SparkSession, folder: str, max_hops: int = redirects.MAX_HOPS
) -> DataFrame:
    """Classify broken chart origins by whether they still resolve through redirects."""
    db = Database(spark, folder)
    redirect_targets = redirects.post_redirect_ends(
        db["slug_redirects"], derived.live_slugs(db), max_hops
    )
    classified = redirects.classify_broken_origins(
        _chart_origins(db).where("NOT is_live"), redirect_targets
    )
    return classified.select("chart_id", "origin_slug", "status", "final_slug", "hops")


def resolve_redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve post redirect chains of any length to their final targets and detect cycles."""
    db = Database(spark, folder)
    return redirects.post_redirect_ends(db["slug_redirects"], derived.live_slugs(db))


def redirect_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Generate web server redirect rules that map each old path directly to the current one.

    Chains are flattened. Redirects that loop, have no valid target or start at a live path are excluded.
    """
    db = Database(spark, folder)
    live_slugs = derived.live_slugs(db)
    prefix = db.site.chart_prefix
    resolved = redirects.post_redirect_ends(db["slug_redirects"], live_slugs).where(
        "status = 'live'"
    )
    post_redirects = filter_unmatched(resolved, live_slugs, "slug").where(
        ~col("slug").startswith(prefix)
    )
    chart_redirects = redirects.chart_slug_targets(
        db["charts"], db["slug_redirects"]
    ).where("via = 'redirect'")

    def build_rules(df: DataFrame, root: str, source: str, target: str) -> DataFrame:
        paths = {
            "from_path": concat(lit(root), source),
            "to_path": concat(lit(root), target),
        }
        return df.where(isnotnull(target)).select(*alias_columns(paths), "hops")

    chart_rules = build_rules(
        chart_redirects.withColumn("hops", lit(1)),
        f"/{prefix}",
        "chart_slug",
        "current_slug",
    )
    return build_rules(post_redirects, "/", "slug", "final_slug").union(chart_rules)


def links_to_lost_addresses(
    spark: SparkSession, folder: str, later_folder: str | None = None
) -> DataFrame:
    """List the live pages in a later snapshot that link to or embed a URL broken by that snapshot.

    Returns (page_slug, kind, slug, n_references, new_slug), where ``new_slug`` is the replacement target, if
    any. Without ``later_folder``, the later snapshot is derived by applying the updates in ``folder``.
    """
    db = Database(spark, folder)
    later_db = (
        Database(spark, later_folder)
        if later_folder
        else later_state(db, addresses.TABLES)
    )
    page_slug = col("slug").alias("page_slug")
    embeds = posts.prefer_documents(
        *derived.published_embeds(later_db), published_only(later_db["posts_gdocs"])
    )
    references = derived.internal_links(later_db).select(
        page_slug, *addresses.parse_address("to_slug", db.site)
    )
    references = references.union(
        embeds.select(page_slug, lit("chart"), "chart_slug")
    ).where("page_slug IS NOT NULL")
    counts = references.groupBy(*references.columns).agg(
        count("*").alias("n_references")
    )
    return skew_aware_join(
        counts,
        addresses.lost(db, later_db).drop("was_redirect"),
        addresses.ADDRESS_COLUMNS,
    )


def resolve_chart_slugs(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each current or former chart slug embedded in a legacy post to its chart."""
    return derived.resolved_embeds(Database(spark, folder))


def chart_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Count embeds per chart and live page across both systems, and how many still use an outdated slug."""
    db = Database(spark, folder)
    embeds = posts.prefer_documents(
        *derived.published_embeds(db), published_only(db["posts_gdocs"])
    )
    resolved = skew_aware_join(
        embeds,
        redirects.chart_slug_targets(db["charts"], db["slug_redirects"]),
        "chart_slug",
    )
    return (
        resolved.where("slug IS NOT NULL")
        .groupBy("chart_id", col("slug").alias("post_slug"))
        .agg(
            count("*").alias("n_embeds"),
            expr("count_if(via = 'redirect') AS n_outdated"),
        )
    )


def migration_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Find charts embedded in a legacy post but missing from the document that replaced it.

    Charts are compared by id, so a chart that the document embeds under a newer slug is not reported.
    """
    db = Database(spark, folder)
    legacy_embeds, document_embeds = derived.published_embeds(db)
    replaced = filter_matched(legacy_embeds, published_only(db["posts_gdocs"]), "slug")
    embeds = replaced.withColumn("is_kept", lit(False)).unionByName(
        document_embeds.withColumn("is_kept", lit(True))
    )
    return (
        skew_aware_join(
            embeds,
            redirects.chart_slug_targets(db["charts"], db["slug_redirects"]),
            "chart_slug",
        )
        .groupBy("slug", "chart_id", "current_slug")
        .agg(F.max("is_kept").alias("is_kept"))
        .where("NOT is_kept")
        .selectExpr("slug AS post_slug", "chart_id", "current_slug AS chart_slug")
    )


def broken_internal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links from published legacy posts to renamed or missing pages and charts."""
    db = Database(spark, folder)
    links = derived.table(db, "post_links").where("kind = 'internal_link'")
    targets = links.select(
        "post_id", evaluate_once(urls.url_slug("url", db.site)).alias("slug")
    ).where("slug IS NOT NULL")
    link_counts = targets.groupBy("post_id", "slug").agg(count("*").alias("n_links"))
    site_addresses = redirects.site_addresses(
        derived.live_slugs(db), db["charts"], db["slug_redirects"], db.site
    )
    joined = lookup(
        filter_matched(link_counts, published_only(db["posts"]), "post_id"),
        site_addresses,
        "slug",
    )
    return joined.where("is_live IS NOT TRUE").select(
        "post_id",
        col("slug").alias("target"),
        when(col("slug").startswith(db.site.chart_prefix), "chart")
        .otherwise("post")
        .alias("target_kind"),
        "n_links",
        expr("has_redirect IS TRUE AS has_redirect"),
    )


def closest_spellings(spark: SparkSession, folder: str, distance: int = 2) -> DataFrame:
    """Fuzzy-match broken link targets to existing slugs, and find near-duplicate variable names.

    Links with a redirect are excluded. Returns one row per remaining target and per variable name.
    """
    db = Database(spark, folder)
    slug = coalesce(urls.chart_slug("target", db.site), "target")
    broken_targets = (
        broken_internal_links(spark, folder)
        .where("NOT has_redirect")
        .select("target_kind", slug)
    )
    names_by_kind = {
        "post": derived.live_slugs(db),
        "chart": db["charts"].select("slug"),
        "variable": db["variables"].select("variable_name"),
    }
    candidates = {
        kind: df.select(lit(kind), "*").toDF("kind", "candidate")
        for kind, df in names_by_kind.items()
    }
    terms = broken_targets.union(candidates["variable"]).toDF("kind", "term")
    return FuzzyMatcher(
        terms, union_by_name(candidates.values()), distance, by=["kind"]
    ).closest()


def match_spellings(
    spark: SparkSession, folder: str, terms: str, candidates: str, distance: int = 2
) -> DataFrame:
    """Fuzzy-match each term to its closest non-identical candidate. Both inputs are given as ``table.column``."""

    def read_column(qualified_name: str) -> DataFrame:
        table, _, column = qualified_name.partition(".")
        return derived.table(Database(spark, folder), table).select(
            col(quoted(column)).cast("string")
        )

    return FuzzyMatcher(
        read_column(terms).toDF("term"),
        read_column(candidates).toDF("candidate"),
        distance,
    ).closest()


def external_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Count external links per host across both publishing systems, including drafts."""
    db = Database(spark, folder)
    document_links = extraction.document_links(db.for_parsing("posts_gdocs"), db.site)
    return (
        derived.table(db, "post_links")
        .unionByName(document_links, allowMissingColumns=True)
        .where("kind = 'external_link'")
        .groupBy(urls.host_name("url").alias("host"))
        .agg(
            count("*").alias("n_links"),
            count_distinct("url").alias("n_urls"),
            count_distinct("post_id").alias("n_legacy_posts"),
            count_distinct("gdoc_id").alias("n_documents"),
        )
    )


def post_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links between each pair of published pages, across both publishing systems."""
    return derived.link_graph(Database(spark, folder))


def _edges(db: Database) -> DataFrame:
    return derived.link_graph(db).selectExpr("from_slug AS source", "to_slug AS target")


def post_link_rank(
    spark: SparkSession, folder: str, damping: float = 0.85
) -> DataFrame:
    """Rank the published pages by PageRank over the internal link graph."""
    db = Database(spark, folder)
    return graphs.page_rank(
        derived.live_slugs(db).toDF("node"), _edges(db), damping
    ).withColumnRenamed("node", "slug")


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each published page's click depth from the nearest home or topic page; null if unreachable."""
    db = Database(spark, folder)
    hubs = published_only(db["posts_gdocs"]).where(
        col("post_type").isin(*HUB_TYPES) & isnotnull("slug")
    )
    depths = graphs.multi_source_bfs(hubs.selectExpr("slug AS node"), _edges(db))
    return derived.live_slugs(db).join(
        depths.toDF("slug", "depth", "hub_slug"), "slug", "left"
    )


def link_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Group published pages into strongly connected components and count each one's inbound and outbound links.

    A reader who enters a component with no outbound links cannot leave it by following links.
    """
    db = Database(spark, folder)
    components = strongly_connected_components(
        derived.live_slugs(db).toDF("node"), _edges(db)
    )
    return components.toDF("slug", "group_slug", "n_pages", "n_entries", "n_exits")
