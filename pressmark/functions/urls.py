"""Parse editor-entered site URLs, tolerating surrounding whitespace, missing schemes and mixed case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from pressmark.functions import text
from pressmark.functions.columns import ColumnOrName, as_column, null_if_empty
from pressmark.site import Site

NON_PAGE_URL_PATTERN = r"(?i)\A(?:\z|#|(?!https?:)[a-z][a-z0-9+.-]*+:)"


def _site_host_pattern(site: Site) -> str:
    return rf"(?:www\.)?{text.literal_pattern(site.host)}(?=[/?#]|\z)"


def site_path_pattern(site: Site) -> str:
    """Build a regex that matches a trimmed on-site URL and captures its path."""
    return (
        rf"(?i)\A(?:(?=/(?!/))|(?:(?:https?:)?//)?{_site_host_pattern(site)})([^?#]*+)"
    )


def is_on_site(url: ColumnOrName, site: Site) -> Column:
    """Check whether the URL is root-relative or uses the site's host, with or without www."""
    return text.strip(url).rlike(site_path_pattern(site))


def url_slug(url: ColumnOrName, site: Site) -> Column:
    """Return the URL path without leading or trailing slashes, or null for external URLs and the site root."""
    return _strip_slashes(regexp_extract(text.strip(url), site_path_pattern(site), 1))


def path_slug(path: ColumnOrName) -> Column:
    """Strip the query, fragment and surrounding slashes from a view log path, returning null if the slug is empty."""
    return _strip_slashes(substring_index(substring_index(path, "?", 1), "#", 1))


def _strip_slashes(path: Column) -> Column:
    return null_if_empty(btrim(path, lit("/")))


def chart_slug(slug: ColumnOrName, site: Site) -> Column:
    """Strip the site's chart prefix from a slug, or return null if the prefix is absent."""
    return text.extract_group(
        slug, rf"(?s)\A{text.literal_pattern(site.chart_prefix)}(.*)"
    )


def classify_link(url: ColumnOrName, site: Site) -> Column:
    """Return ``internal_link`` or ``external_link``, or null for empty, fragment-only and non-HTTP(S) links."""
    url = as_column(url)
    is_external = url.rlike(rf"(?i)\A(?:https?:)?//(?!{_site_host_pattern(site)})")
    return when(is_external, "external_link").when(
        ~url.rlike(NON_PAGE_URL_PATTERN), "internal_link"
    )


def host_name(url: ColumnOrName) -> Column:
    """Extract the lowercase host of an absolute URL, without the port or leading www."""
    return lower(regexp_extract(url, r"(?i)//(?:www\.)?([^/?#:]*)", 1))
