"""Jobs for browsing any table. The parameter defaults serve as usage examples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, transform, when

from pressmark.catalog import EDITORIAL
from pressmark.functions import documents, sql_helpers, variants
from pressmark.functions.columns import literal_columns, evaluate_once
from pressmark.operators import (
    extraction,
    facets,
    filters,
    labels,
    ordering,
    paging,
    plotting,
)
from pressmark.operators.filters import Filter
from pressmark.operators.joins import union_by_name, filter_matched
from pressmark.operators.ordering import ROW_CAP, Cursor
from pressmark.plans import derived
from pressmark.plans.audiences import Audience
from pressmark.sources.tables import Database, register_views

RECENT_RATES = (
    Filter("variable_name", "contains", "rate"),
    *filters.time_range_filters("created_at", "2019-01-01", "2024-07-01"),
)
RECENT_VIEWS = (Filter("viewed_at", "ge", "2024-07-01"),)
OUTSIDE_CHART_VIEWS = (
    Filter("device", "in", ("mobile", "tablet")),
    Filter("page_path", "like", "/grapher/%"),
    Filter("referrer", "not_like", "https://example.org/%"),
)
RECENT_ANONYMOUS_VIEWS = (Filter("visitor_id", "null"), *RECENT_VIEWS)
NAME_SEARCHES = {
    "exact": "forest area",
    "contains": "%",
    "prefix": "forest_",
    "suffix": "(km²)",
}
GROUP_RATE_OR_UNIT = r"[Rr]ate - Group: \p{Lu}\p{Ll}+|\((km²|kWh)\)"
GROUP_AND_AGE = r"Group: (\p{L}+) - Age: ([0-9]+)-([0-9]+)(?: \(([^()]*)\))?"
LOOKED_UP_COLUMNS = {"charts": ("chart_id", "slug", "title", "published")}
PAGE_CURSORS = {
    "first": None,
    "dated": Cursor("2022-07-28 00:00:00", 800),
    "undated": Cursor(None, 800),
}

DATASET_YEARS = """
    SELECT dataset_id, obs_year, sum(n_rows) AS n_rows, count(*) AS n_variables
    FROM (SELECT variable_id, obs_year, count(*) AS n_rows FROM data_values WHERE obs_year >= :since GROUP BY ALL)
    JOIN variables USING (variable_id)
    JOIN datasets USING (dataset_id)
    WHERE namespace_name = :namespace
    GROUP BY dataset_id, obs_year
    ORDER BY n_rows DESC, dataset_id, obs_year
"""
DATASET_YEARS_PARAMETERS = {"namespace": "inhouse", "since": 2000}
LIVE_EMBEDS = """
    SELECT post_id, position, chart_slug, page.slug AS post_slug, grapher_id
    FROM post_charts
    JOIN posts_unified AS page ON wordpress_id = post_id
    LEFT JOIN (SELECT slug, max(chart_id) AS grapher_id FROM charts GROUP BY slug) AS chart ON chart.slug <=> chart_slug
"""
SUBTITLES_AND_ORIGINS = """
    SELECT chart_id, subtitle,
           pattern_test(subtitle, '[0-9]') AS has_number,
           pattern_capture(subtitle, '([0-9]+)') AS first_number,
           url_slug(origin_url) AS origin_slug
    FROM (SELECT chart_id, json_string(config, '$.subtitle') AS subtitle,
                 json_string(config, '$.originUrl') AS origin_url
          FROM charts)
"""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return derived.table(Database(spark, folder), name)


def _query(
    db: Database,
    statement: str,
    parameters: Mapping | None,
    attach: Mapping[str, str] | None,
) -> DataFrame:
    attached = {
        name: Database(db.spark, folder) for name, folder in (attach or {}).items()
    }
    return Audience(db, attached).query(statement, parameters)


def table_page(
    spark: SparkSession,
    folder: str,
    table: str,
    where: Sequence[Filter] = (),
    columns: Sequence[str] | None = None,
    cap: int = ROW_CAP,
    sort: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``cap`` matching rows of any table, with labels and links.

    Rows are ordered by ``sort`` (``-name`` for descending), then by the table's default order. Each row
    includes its ``position``, the total match count ``n_matching``, and whether the page is ``truncated``.
    """
    db = Database(spark, folder)
    filtered = filters.apply_filters(derived.table(db, table), where)
    spec = db.catalog[table]
    projected = filters.project(
        filtered.orderBy(*paging.sort_columns(paging.total_order(spec, sort))), columns
    )
    # Avoid a name collision: the link tables already have a column for the position within the post.
    page = ordering.cap_rows(
        projected.withColumnRenamed("position", "position_in_post"), cap
    )
    page = labels.with_labels_and_urls(page, spec, db)
    page_columns = [name for name in page.columns if name != "truncated"]
    n_matching = filtered.select(F.count("*")).scalar().alias("n_matching")
    return (
        page.select(*page_columns, n_matching, "truncated")
        .orderBy("position")
        .limit(cap)
    )


def page_through_table(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    where: Sequence[Filter] = (),
    sort: Sequence[str] = (),
    size: int = ROW_CAP,
    cursor: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Paginate the matching rows of any table, with labels and links. Each row appears on exactly one page.

    ``sort`` works as in ``table_page``. All pages are returned by default. Set ``cursor`` to the last row seen to get
    only the next page, or to {} for the first page. If no table is given, legacy post links are paginated by URL.
    """
    if size < 1:
        raise ValueError("a page holds at least one row")
    if not table:
        table = "post_links"
        where = where or [Filter("kind", "ne", "image")]
        sort = sort or ["url"]
    db = Database(spark, folder)
    rows = filters.apply_filters(derived.table(db, table), where)
    order = paging.total_order(db.catalog[table], sort)
    pages = (
        paging.paginate(rows, order, size)
        if cursor is None
        else paging.next_page(rows, order, size, cursor)
    )
    labelled = labels.with_labels_and_urls(pages, db.catalog[table], db)
    return labelled.select(
        *(name for name in labelled.columns if name != "n_matching"), "n_matching"
    )


def browse_table(
    spark: SparkSession,
    folder: str,
    where: Sequence[Filter] = RECENT_RATES,
    cap: int = ROW_CAP,
) -> DataFrame:
    """Return a page of variables filtered by name and creation date, using :func:`table_page` with fixed columns."""
    columns = ["variable_id", "variable_name", "created_at", "dataset_id"]
    page = table_page(spark, folder, "variables", where, columns, cap)
    return page.select(
        "position", *columns, "dataset_label", "variable_url", "n_matching", "truncated"
    )


def run_sql(
    spark: SparkSession,
    folder: str,
    statement: str = DATASET_YEARS,
    parameters: Mapping[str, Any] = DATASET_YEARS_PARAMETERS,
    cap: int = ROW_CAP,
    attach: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a read-only query over a folder's tables, and return at most ``cap`` rows in query order.

    The statement may use any table or view in the catalogue, the SQL helpers and ``:name``
    parameters. ``attach`` maps database names to additional folders, which can be queried as
    ``database.table``. No other data is accessible. The default statement counts the observations of
    in-house datasets per year.
    """
    return ordering.cap_rows(
        _query(Database(spark, folder), statement, parameters, attach), cap
    )


def linked_sql_results(
    spark: SparkSession,
    folder: str,
    statement: str = LIVE_EMBEDS,
    parameters: Mapping[str, Any] | None = None,
    attach: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a read-only query like ``run_sql``, but return all rows and add ``NAME_url`` for each id or slug column.

    Link types are inferred from column names only. The default statement lists charts embedded in live legacy posts.
    """
    db = Database(spark, folder)
    return labels.with_result_urls(
        ordering.with_unique_column_names(_query(db, statement, parameters, attach)),
        db.site,
    )


def register_sql_helpers(spark: SparkSession, folder: str) -> DataFrame:
    """Register the JSON, regex and URL helpers as SQL functions, and apply them to every chart's config."""
    register_views({"charts": Database(spark, folder)["charts"]})
    sql_helpers.register_helpers(spark)
    return spark.sql(SUBTITLES_AND_ORIGINS)


def filter_name(
    spark: SparkSession, folder: str, searches: Mapping[str, str] = NAME_SEARCHES
) -> DataFrame:
    """Match variable names against literal text, case-insensitively, evaluating all search modes in one scan."""
    variables = Database(spark, folder)["variables"]
    conditions = {
        mode: Filter("variable_name", mode, text).condition(variables)
        for mode, text in searches.items()
    }
    return variables.select(
        explode(filters.matching_condition_names(conditions)).alias("mode"),
        "variable_id",
        "variable_name",
    )


def filter_regex(
    spark: SparkSession, folder: str, pattern: str = GROUP_RATE_OR_UNIT
) -> DataFrame:
    """Find the variables whose name contains a match for a regular expression."""
    filtered = filters.apply_filters(
        Database(spark, folder)["variables"],
        [Filter("variable_name", "regex", pattern)],
    )
    return filtered.select("variable_id", "variable_name", "dataset_id")


def filter_date(
    spark: SparkSession, folder: str, start: str = "2022-01-01", end: str = "2024-01-01"
) -> DataFrame:
    """Find the variables created between ``start`` (inclusive) and ``end`` (exclusive)."""
    filtered = filters.apply_filters(
        Database(spark, folder)["variables"],
        filters.time_range_filters("created_at", start, end),
    )
    return filtered.select("variable_id", "variable_name", "created_at")


def filter_rows(
    spark: SparkSession,
    folder: str,
    table: str = "pageviews",
    alternatives: Sequence[Sequence[Filter]] = (
        OUTSIDE_CHART_VIEWS,
        RECENT_ANONYMOUS_VIEWS,
    ),
    drop: Sequence[str] = ("received_at",),
) -> DataFrame:
    """Return the rows that match every filter in at least one of the ``alternatives``."""
    return filters.apply_filters(_table(spark, folder, table), *alternatives).drop(
        *drop
    )


def linkable_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the published documents that have a usable slug and title, without reading their content."""
    published = filters.published_only(Database(spark, folder)["posts_gdocs"])
    linkable = filters.apply_filters(
        published, [Filter("slug", "present"), Filter("title", "present")]
    )
    return filters.project(linkable, drop=["content_json"])


def lookup_rows(
    spark: SparkSession,
    folder: str,
    table: str = "charts",
    keys: Sequence[Any] | None = None,
    keys_from: str = "tag_links",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Look up rows of any table by ``keys`` or, if omitted, by the keys present in the ``keys_from`` table.

    By default, returns all tagged charts, with no row limit and without the large config column.
    """
    db = Database(spark, folder)
    rows = derived.table(db, table)
    key = db.catalog[table].key
    if not key:
        raise ValueError(f"{table} has no key")
    if keys is None:
        rows = filter_matched(rows, derived.table(db, keys_from), key)
    else:
        rows = filters.apply_filters(rows, [Filter(key, "in", keys)])
    return filters.project(rows, columns or LOOKED_UP_COLUMNS.get(table))


def default_order(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers within each table that has a default order, by descending id, in one distributed sort."""

    def select_sort_keys(name: str) -> DataFrame:
        column = EDITORIAL[name].sort_descending
        numeric_key = column if EDITORIAL[name].columns[column] != "string" else "0L"
        return db[name].selectExpr(
            f"'{name}' AS table_name",
            f"{numeric_key} AS number",
            f"string({column}) AS row_id",
        )

    db = Database(spark, folder)
    sort_keys = union_by_name(
        select_sort_keys(name)
        for name, spec in EDITORIAL.items()
        if spec.sort_descending
    )
    numbered = ordering.number_rows(
        sort_keys, [desc("number"), desc("row_id")], within=["table_name"]
    )
    return numbered.select("table_name", "position", "row_id")


def recently_edited_charts(
    spark: SparkSession, folder: str, count: int = 100
) -> DataFrame:
    """List the ``count`` most recently edited charts."""
    edited = (
        Database(spark, folder)["charts"]
        .where("updated_at IS NOT NULL")
        .select("chart_id", "title", "updated_at")
    )
    return ordering.top_rows(edited, [desc("updated_at"), desc("chart_id")], count)


def page_after_cursor(
    spark: SparkSession,
    folder: str,
    cursors: Mapping[str, Cursor | None] = PAGE_CURSORS,
    size: int = ROW_CAP,
) -> DataFrame:
    """Fetch a page of variables, newest first, after each named (created_at, variable_id) cursor."""
    variables = Database(spark, folder)["variables"].select("variable_id", "created_at")

    def fetch_page(name: str, cursor: Cursor | None) -> DataFrame:
        rows = ordering.page_after(
            variables, "created_at", "variable_id", cursor and Cursor(*cursor), size
        )
        return rows.select(*literal_columns(page=name), "*")

    return union_by_name(fetch_page(name, cursor) for name, cursor in cursors.items())


def facet_columns(
    spark: SparkSession,
    folder: str,
    table: str = "pageviews",
    columns: Sequence[str] = ("device", "page_path", "referrer"),
    where: Sequence[Filter] = RECENT_VIEWS,
    size: int = facets.FACET_SIZE,
) -> DataFrame:
    """Count the most frequent values of the given columns over all rows that match the filters."""
    return facets.column_facets(
        filters.apply_filters(_table(spark, folder, table), where), columns, size
    )


def facet_dates(
    spark: SparkSession,
    folder: str,
    table: str = "variables",
    column: str = "created_at",
) -> DataFrame:
    """Return the days, months and years with the most rows."""
    return facets.date_facets(_table(spark, folder, table), column).drop("truncated")


def facet_array(
    spark: SparkSession,
    folder: str,
    table: str = "charts",
    column: str = "config",
    path: str = "$.keywords",
) -> DataFrame:
    """Count rows per string element of the array at ``path`` in a JSON column."""
    elements = variants.array_at(variants.parse_fields(column), path)
    strings = transform(elements, lambda element: variants.string_at(element))
    return facets.array_facet(_table(spark, folder, table), strings)


def suggest_facets(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = (
        "posts",
        "posts_gdocs",
        "charts",
        "variables",
        "datasets",
        "pageviews",
    ),
) -> DataFrame:
    """Find the low-cardinality columns that are suitable as facets."""
    db = Database(spark, folder)
    return facets.suggested_facets({name: db[name] for name in tables})


def approx_frequent_values(
    spark: SparkSession,
    folder: str,
    table: str = "pageviews",
    columns: Sequence[str] = ("page_path", "referrer", "visitor_id"),
    share: float = 0.01,
) -> DataFrame:
    """Estimate the frequent values of high-cardinality columns, where exact counts would be slow."""
    return facets.frequent_values(_table(spark, folder, table), columns, share)


def plot_points(
    spark: SparkSession,
    folder: str,
    table: str = "data_values",
    x: str = "obs_year",
    y: str = "obs_value",
    series: str | None = None,
    aggregate: str = "avg",
    bins: int = 100,
) -> DataFrame:
    """Downsample a table to at most ``bins`` points per series, for plotting ``y`` against ``x``."""
    return plotting.binned_points(
        _table(spark, folder, table), x, y, series, aggregate, bins
    )


def regex_columns(
    spark: SparkSession,
    folder: str,
    pattern: str = GROUP_AND_AGE,
    names: Sequence[str] = ("group_name", "age_from", "age_to", "name_unit"),
) -> DataFrame:
    """Split structured variable names into one column per regex capture group."""
    captures = extraction.capture_columns("variable_name", pattern, names)
    return Database(spark, folder)["variables"].select("variable_id", *captures)


def json_rows(
    spark: SparkSession,
    folder: str,
    table: str = "sources",
    column: str = "description",
    path: str = "$",
) -> DataFrame:
    """Explode the object or array at ``path`` in a JSON column into one row per member."""
    db = Database(spark, folder)
    return extraction.json_members(db[table], db.catalog[table].key, column, path)


def format_json(
    spark: SparkSession,
    folder: str,
    table: str = "sources",
    column: str = "description",
) -> DataFrame:
    """Validate, minify and pretty-print a JSON column, preserving key order and the original text of each token."""
    db = Database(spark, folder)
    validated = db[table].withColumn(
        "is_valid", evaluate_once(variants.is_valid(column))
    )
    compacted = validated.withColumn(
        "compact", when(col("is_valid"), variants.compact(column))
    )
    return compacted.select(
        db.catalog[table].key,
        "is_valid",
        "compact",
        documents.indent_json("compact").alias("pretty"),
    )
