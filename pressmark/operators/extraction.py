"""Extract links, chart embeds, layout blocks, regex matches and JSON members from text columns.

Each is a narrow transformation: positions are computed within the row, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    map_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

from pressmark.functions import documents, markup, text, urls, variants
from pressmark.functions.columns import ColumnOrName, as_column, let, null_if_empty
from pressmark.site import Site


def _url(value: Column) -> Column:
    return replace(text.strip(value), lit("&amp;"), lit("&"))


def extract_url_tags() -> Column:
    """Extract a legacy post's link, image and iframe tags for reuse by :func:`extract_links` and :func:`extract_embeds`."""
    return markup.extract_start_tags("content_html", "a", "img", "iframe")


def _is_iframe(tag: Column) -> Column:
    return tag.rlike(r"\A[iI][fF]")


def extract_links(tags: ColumnOrName, site: Site) -> Column:
    """Return an array of (kind, url) structs for the link and image tags.

    ``kind`` is ``internal_link``, ``external_link`` or ``image``. Empty URLs, fragment-only
    links and links with a scheme such as ``mailto:`` are excluded.
    """

    def parse_link(tag: Column) -> Column:
        is_image = tag.rlike(r"\A[iI]")
        raw_url = when(is_image, markup.attribute(tag, "src")).otherwise(
            markup.attribute(tag, "href")
        )

        def classify(url: Column) -> Column:
            kind = when(~is_image, urls.classify_link(url, site)).when(
                url != "", "image"
            )
            return struct(kind.alias("kind"), url.alias("url"))

        return let(_url(raw_url), classify)

    candidates = transform(F.filter(tags, lambda tag: ~_is_iframe(tag)), parse_link)
    return F.filter(candidates, lambda candidate: candidate["kind"].isNotNull())


def extract_embeds(tags: ColumnOrName, site: Site) -> Column:
    """Return an array of slugs for the site's charts embedded by the iframe tags."""

    def extract_chart_slug(tag: Column) -> Column:
        return urls.chart_slug(urls.url_slug(markup.attribute(tag, "src"), site), site)

    return array_compact(transform(F.filter(tags, _is_iframe), extract_chart_slug))


def explode_links(posts: DataFrame, links: Column) -> DataFrame:
    exploded = posts.select("post_id", posexplode(links).alias("position", "link"))
    return exploded.select("post_id", "position", "link.*")


def explode_embeds(posts: DataFrame, embeds: Column) -> DataFrame:
    return posts.select("post_id", posexplode(embeds).alias("position", "chart_slug"))


def legacy_links(posts: DataFrame, site: Site) -> DataFrame:
    """Return (post_id, position, kind, url) for each link and image in the HTML of legacy posts."""
    return explode_links(
        posts,
        extract_links(markup.extract_start_tags("content_html", "a", "img"), site),
    )


def chart_embeds(posts: DataFrame, site: Site) -> DataFrame:
    """Return (post_id, position, chart_slug) for each iframe in a legacy post that embeds one of the site's charts."""
    return explode_embeds(
        posts, extract_embeds(markup.extract_start_tags("content_html", "iframe"), site)
    )


def document_links(
    gdocs: DataFrame, site: Site, keep: Sequence[str] = ("gdoc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus (kind, url) for each link, image and chart at any depth in a document."""
    links = gdocs.select(*keep, inline(documents.addresses("content_json"))).withColumn(
        "url", text.strip("url")
    )
    block_type = col("block_type")
    kind = when(block_type.isin("image", "chart"), block_type).otherwise(
        urls.classify_link("url", site)
    )
    return links.select(*keep, kind.alias("kind"), "url").where(
        "kind IS NOT NULL AND url != ''"
    )


def layout_blocks(posts: DataFrame) -> DataFrame:
    """Return (post_id, position, block, attributes, self_closed, depth) for each ``<!-- wp:... -->`` comment.

    Depth is computed without a running sum. An element's index in a filtered array is the number of
    preceding elements of the same type, which gives the counts of preceding opening and closing comments.
    """
    comments = transform(markup.comments("content_html"), text.strip)
    block_comments = F.filter(comments, lambda comment: comment.rlike(r"\A/?wp:"))
    indexed_comments = transform(
        block_comments,
        lambda comment, i: struct(comment.alias("comment"), i.alias("index")),
    )
    opening_comments = transform(
        F.filter(indexed_comments, lambda item: item["comment"].startswith("wp:")),
        lambda item, position: struct(
            item["comment"].alias("comment"),
            position.alias("position"),
            (item["index"] - position).alias("closings"),
            item["comment"].endswith("/").alias("self_closed"),
        ),
    )

    def filter_and_index(blocks: Column, self_closed: bool) -> Column:
        matching_blocks = F.filter(
            blocks, lambda block: block["self_closed"] == self_closed
        )
        return transform(
            matching_blocks, lambda block, i: block.withField("earlier_alike", i)
        )

    blocks = let(
        opening_comments,
        lambda items: concat(
            filter_and_index(items, False), filter_and_index(items, True)
        ),
    )
    comment_body = regexp_replace("comment", r"\Awp:|/\z", "")
    name_pattern = rf"\A[^{text.SPACE}]*+"
    return posts.select("post_id", inline(blocks)).select(
        "post_id",
        "position",
        regexp_extract(comment_body, name_pattern, 0).alias("block"),
        null_if_empty(text.strip(regexp_replace(comment_body, name_pattern, ""))).alias(
            "attributes"
        ),
        "self_closed",
        expr(
            "greatest(IF(self_closed, position - earlier_alike, earlier_alike) - closings, 0) AS depth"
        ),
    )


def capture_columns(
    column: ColumnOrName, pattern: str, names: Sequence[str]
) -> list[Column]:
    """Return one named column per capture group of the first match, with null for non-participating groups.

    Spark returns an empty string for such a group. A backreference to it fails to match, which
    distinguishes it from a group that captured an empty string.
    """

    def extract_capture(group: int) -> Column:
        matched_empty = as_column(column).rlike(rf"\A(?>(?s:.*?)(?:{pattern}))\{group}")
        return coalesce(
            text.extract_group(column, pattern, group), when(matched_empty, "")
        )

    has_match = as_column(column).rlike(pattern)
    return [
        when(has_match, extract_capture(group)).alias(name)
        for group, name in enumerate(names, 1)
    ]


def explode_matches(
    df: DataFrame, key: str, column: ColumnOrName, pattern: str
) -> DataFrame:
    """Return (key, position, matched) for each regex match, from left to right."""
    return df.select(
        key,
        posexplode(regexp_extract_all(column, lit(pattern), 0)).alias(
            "position", "matched"
        ),
    )


def json_members(df: DataFrame, key: str, column: str, path: str = "$") -> DataFrame:
    """Return (key, member, json_type, value) for each object entry or array element at a JSON path.

    ``member`` is the entry's key or the element's zero-based index. ``value`` is a string for a scalar,
    null for a JSON null, and compact JSON for an object or array.
    """

    def extract_members(container: Column) -> Column:
        elements = transform(
            variants.array_at(container),
            lambda value, i: struct(
                i.cast("string").alias("key"), value.alias("value")
            ),
        )
        return coalesce(map_entries(variants.object_at(container)), elements)

    exploded = df.select(
        key,
        inline(let(variants.at(variants.parse(column), path), extract_members)).alias(
            "member", "value"
        ),
    )
    return exploded.select(
        key,
        "member",
        variants.json_type("value").alias("json_type"),
        col("value").cast("string"),
    )
