"""Enrich key columns with parent labels, parent previews and URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from pressmark.catalog import TableSpec
from pressmark.functions import entity_links
from pressmark.functions.columns import literal_columns, alias_columns
from pressmark.operators.joins import lookup
from pressmark.site import Site
from pressmark.sources.tables import Database


def with_parent(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    key: str,
    fields: Sequence[str],
    name: str = "parent",
) -> DataFrame:
    """Add a struct of ``fields`` from the parent row referenced by a foreign key, or null if there is no match."""
    return lookup(
        df,
        parent_df.select(col(key).alias(foreign_key), struct(*fields).alias(name)),
        foreign_key,
    )


def with_label(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add the parent's label for a foreign key, e.g. ``dataset_label`` for ``dataset_id``."""
    label = col(spec.label).alias(f"{_strip_id_suffix(foreign_key)}_label")
    return lookup(
        df, parent_df.select(col(spec.key).alias(foreign_key), label), foreign_key
    )


def _get_link_rules(
    df: DataFrame, table: str | None, site: Site
) -> dict[str, entity_links.LinkRule]:
    rules = {
        column: entity_links.find_link_rule(site, table, column)
        for column in df.columns
    }
    return {column: rule for column, rule in rules.items() if rule}


def _strip_id_suffix(column: str) -> str:
    return column.removesuffix("_id")


def with_urls(df: DataFrame, table: str, site: Site) -> DataFrame:
    """Add a URL for each column with a link rule, e.g. ``chart_url`` for ``chart_id``, ``slug_url`` for ``slug``."""
    url_columns = {
        f"{_strip_id_suffix(column)}_url": rule.url(column)
        for column, rule in _get_link_rules(df, table, site).items()
    }
    if table == "slug_redirects" and "slug_url" in url_columns:
        kind = col("kind") if "kind" in df.columns else lit(None)
        post_url = entity_links.find_link_rule(site, None, "post_slug").url("slug")
        url_columns["slug_url"] = when(kind == "chart", url_columns["slug_url"]).when(
            kind == "post", post_url
        )
    return df.withColumns(url_columns)


def with_result_urls(result: DataFrame, site: Site) -> DataFrame:
    """Add ``NAME_url``, if missing, for each query result column whose unqualified name matches a link rule."""
    url_columns = {
        f"{column}_url": rule.url(column)
        for column, rule in _get_link_rules(result, None, site).items()
    }
    return result.select(
        "*",
        *(
            url.alias(name)
            for name, url in url_columns.items()
            if name not in result.columns
        ),
    )


def with_labels_and_urls(df: DataFrame, spec: TableSpec, db: Database) -> DataFrame:
    """Add URLs for a table's own columns and a label for each foreign key.

    A foreign key with no link rule falls back to its parent row's URL: the admin page if the parent table
    has one, and otherwise the parent's page on the site.
    """
    df = with_urls(df, spec.name, db.site)
    for foreign_key in (column for column in spec.parents if column in df.columns):
        parent_spec = db.catalog[spec.parents[foreign_key]]
        lookup_columns = {
            foreign_key: col(parent_spec.key),
            f"{_strip_id_suffix(foreign_key)}_label": col(parent_spec.label),
        }
        rules = _get_link_rules(db[parent_spec.name], parent_spec.name, db.site)
        link_column = next(
            (
                name
                for name in (parent_spec.key, parent_spec.unique_slug)
                if name in rules
            ),
            None,
        )
        if link_column and f"{_strip_id_suffix(foreign_key)}_url" not in df.columns:
            lookup_columns[f"{_strip_id_suffix(foreign_key)}_url"] = rules[
                link_column
            ].url(link_column)
        df = lookup(
            df, db[parent_spec.name].select(*alias_columns(lookup_columns)), foreign_key
        )
    return df


def with_row_link_urls(df: DataFrame, column: str, site: Site) -> DataFrame:
    """Add ``url`` from a column of table row links, for foreign keys whose name matches no link rule."""
    return df.withColumn("url", entity_links.row_link_url(column, site))


def url_cells(df: DataFrame, spec: TableSpec, site: Site) -> DataFrame:
    """Return (table_name, column_name, row_id, url, link_title) for each non-blank cell with a link rule."""
    link_structs = [
        struct(
            *literal_columns(column_name=column, link_title=rule.title),
            rule.url(column).alias("url"),
        )
        for column, rule in _get_link_rules(df, spec.name, site).items()
    ]
    links = df.select(
        col(spec.key).cast("string").alias("row_id"), inline(array(*link_structs))
    )
    return links.where("url IS NOT NULL").select(
        *literal_columns(table_name=spec.name),
        "column_name",
        "row_id",
        "url",
        "link_title",
    )
