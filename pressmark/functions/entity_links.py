"""Build links to the public site or the admin tool from ID and slug columns in any table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    substring_index,
    when,
)

from pressmark.functions import text
from pressmark.functions.columns import ColumnOrName, as_column
from pressmark.site import Site


@dataclass(frozen=True)
class LinkRule:
    """Rule for building URLs from one type of ID or slug.

    ``columns`` lists the matching column names, unqualified or as ``table.column``. ``template``
    has a ``{}`` placeholder for the value. If the value is a primary key, ``row_table`` names its table.
    """

    columns: tuple[str, ...]
    template: str
    title: str
    row_table: str | None = None

    def fill(self, value: Column) -> Column:
        prefix, suffix = self.template.split("{}")
        return concat(lit(prefix), value, lit(suffix))

    def url(self, value: ColumnOrName) -> Column:
        """Build the URL for a value without URL-encoding it; null if the value is null or blank."""
        string_value = as_column(value).cast("string")
        return when(text.is_present(string_value), self.fill(string_value))


def build_link_rules(site: Site) -> list[LinkRule]:
    """Build the link rules (URL templates and tooltips) for the site and its admin tool."""
    root = f"https://{site.host}/"
    admin = site.admin_url
    title_suffix = f"on {site.host} (only works if published)"
    post_tables = (
        "posts",
        "posts_gdocs",
        "posts_unified",
        "posts_unified_with_content",
    )
    post_slug_columns = ("post_slug", *(f"{table}.slug" for table in post_tables))
    return [
        LinkRule(post_slug_columns, root + "{}", f"Open post {title_suffix}"),
        LinkRule(
            ("slug", "chart_slug", "grapher_slug"),
            root + site.chart_prefix + "{}",
            f"Open chart {title_suffix}",
        ),
        LinkRule(
            ("posts_gdocs.gdoc_id",),
            admin + "/gdocs/{}/preview",
            "Preview post in grapher admin",
            "posts_gdocs",
        ),
        LinkRule(
            ("chart_id", "grapher_id"),
            admin + "/charts/{}/edit",
            "Open chart in grapher admin",
            "charts",
        ),
        LinkRule(
            ("variable_id",),
            admin + "/variables/{}",
            "Open variable in grapher admin",
            "variables",
        ),
        LinkRule(
            ("dataset_id",),
            admin + "/datasets/{}",
            "Open dataset in grapher admin",
            "datasets",
        ),
        LinkRule(("tag_id",), admin + "/tags/{}", "Open tag in grapher admin", "tags"),
    ]


def find_link_rule(site: Site, table: str | None, column: str) -> LinkRule | None:
    """Return the link rule for a column, if any. A table-qualified match takes precedence."""
    rules_by_column = {
        name: rule for rule in build_link_rules(site) for name in rule.columns
    }
    return rules_by_column.get(f"{table}.{column}") or rules_by_column.get(column)


def row_link_url(link: ColumnOrName, site: Site) -> Column:
    """Convert a ``/database/table/id`` link to its admin URL; null for any other link."""
    row_id = substring_index(link, "/", -1)
    prefix = left(link, length(link) - length(row_id))
    rules = [rule for rule in build_link_rules(site) if rule.row_table]
    return coalesce(
        *(
            when(prefix == f"/{site.database}/{rule.row_table}/", rule.fill(row_id))
            for rule in rules
        )
    )
