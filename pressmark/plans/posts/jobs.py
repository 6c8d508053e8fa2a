"""Jobs that merge posts from the two publishing systems and parse their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, inline, when

from pressmark.functions import documents, markup, text
from pressmark.operators import extraction, filters, posts
from pressmark.plans import derived
from pressmark.sources.tables import Database, store

PERCENTAGE_PATTERN = r"([0-9]+(?:\.[0-9]+)?) ?%"


def posts_unified(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the unified live pages. A published document takes precedence over a legacy post with the same slug."""
    db = Database(spark, folder)
    return store(
        posts.unify_posts(db["posts"], db["posts_gdocs"]), "posts_unified", output
    )


def posts_unified_with_content(spark: SparkSession, folder: str) -> DataFrame:
    """Register the unified posts, with their parsed document and markdown, as a temp view named after this job."""
    view = derived.table(Database(spark, folder), "posts_unified_with_content")
    view.createOrReplaceTempView("posts_unified_with_content")
    return view


def retrofit_post_type(spark: SparkSession, folder: str) -> DataFrame:
    """Map every legacy post, including drafts, to its post type in the new system."""
    return Database(spark, folder)["posts"].select(
        "post_id", "legacy_kind", posts.legacy_post_type().alias("post_type")
    )


def html_to_markdown(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the legacy posts with a markdown copy of their HTML, and return (post_id, markdown)."""
    converted = posts.with_markdown(Database(spark, folder).for_parsing("posts"))
    return store(converted, "posts", output).select("post_id", "markdown")


def blocks_to_markdown(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the documents with a markdown copy of their blocks, and return (gdoc_id, markdown)."""
    converted = posts.with_markdown(Database(spark, folder).for_parsing("posts_gdocs"))
    return store(converted, "posts_gdocs", output).select("gdoc_id", "markdown")


def post_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract and write every internal link, external link and image in legacy posts, in order of appearance."""
    db = Database(spark, folder)
    return store(
        extraction.legacy_links(db.for_parsing("posts"), db.site), "post_links", output
    )


def post_charts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract and write the slugs of charts embedded in legacy posts, in order of appearance."""
    db = Database(spark, folder)
    return store(
        extraction.chart_embeds(db.for_parsing("posts"), db.site), "post_charts", output
    )


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's links, images and chart embeds, which the legacy link tables do not cover."""
    db = Database(spark, folder)
    links = extraction.document_links(db.for_parsing("posts_gdocs"), db.site)
    return links.groupBy("gdoc_id", "kind", "url").agg(count("*").alias("n"))


def layout_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Extract layout directives and their nesting depth from the HTML comments of legacy posts."""
    return extraction.layout_blocks(Database(spark, folder).for_parsing("posts"))


def json_leaves(
    spark: SparkSession,
    folder: str,
    table: str = "posts_gdocs",
    column: str = "content_json",
) -> DataFrame:
    """Flatten a JSON column into one row per leaf, addressed by JSON Pointer. Invalid JSON produces no rows."""
    db = Database(spark, folder)
    return db.for_parsing(table).select(
        db.catalog[table].key, inline(documents.leaves(column))
    )


def regex_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List every percentage in the visible text of legacy posts, for fact checking."""
    matches = pattern_matches(
        spark, folder, "posts", "content_html", PERCENTAGE_PATTERN
    )
    return matches.withColumn(
        "percent", text.extract_group("matched", PERCENTAGE_PATTERN).cast("double")
    )


def pattern_matches(
    spark: SparkSession, folder: str, table: str, column: str, pattern: str
) -> DataFrame:
    """List all regex matches in a column of a keyed table. For article content, only visible text is searched."""
    db = Database(spark, folder)
    if not (key := db.catalog[table].key):
        raise ValueError(f"{table} has no key")
    extract_text = {"content_html": markup.prose, "content_json": documents.prose}.get(
        column, col
    )
    df = (
        db.for_parsing(table)
        if table in db and column in db.catalog[table].columns
        else derived.table(db, table)
    )
    return extraction.explode_matches(df, key, extract_text(column), pattern)


def migration_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each slug's migration status from the legacy system to the new one, including drafts."""
    db = Database(spark, folder)
    status = (
        when(col("n_documents") == 0, "legacy_only")
        .when(col("n_legacy") == 0, "document_only")
        .when(col("n_published_documents") > 0, "migrated")
        .otherwise("in_progress")
    )
    usage = posts.slug_usage(db["posts"], db["posts_gdocs"]).where("slug IS NOT NULL")
    return usage.select(
        "slug", "n_legacy", "n_documents", status.alias("status"), "last_updated_at"
    )


def slug_set_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the union, intersection and difference of the two systems' slugs from a single aggregation.

    As in SQL set operations, null is treated as a regular value. Only ``union_all`` counts duplicates.
    """
    db = Database(spark, folder)
    in_legacy = col("n_legacy") > 0
    in_documents = col("n_documents") > 0
    operations = filters.matching_condition_names(
        {
            "union_all": in_legacy | in_documents,
            "union": in_legacy | in_documents,
            "intersect": in_legacy & in_documents,
            "except": in_legacy & ~in_documents,
        }
    )
    members = posts.slug_usage(db["posts"], db["posts_gdocs"]).withColumn(
        "operation", explode(operations)
    )
    return members.selectExpr(
        "operation",
        "slug",
        "IF(operation = 'union_all', n_legacy + n_documents, 1) AS n",
    )
