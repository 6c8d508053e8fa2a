"""Convert legacy HTML to searchable markdown using regex replacements in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from pressmark.functions import markup
from pressmark.functions.columns import ColumnOrName, let

# Control characters replace tag delimiters during the rewrites, so that angle brackets in text and
# attribute values are not mistaken for markup. The opening sentinel is four characters long because
# Java scans text several times faster when a pattern starts with a literal of that length.
MARK, CLOSE = "\x01", "\x02"
OPEN = MARK * 4
# Sentinels for the brackets around link text.
LINK, END_OF_LINK = "\x03", "\x04"

# Block-level elements, which are separated from the surrounding text.
BLOCK_TAGS = "p|div|section|article|aside|header|footer|nav|main|blockquote|pre|figure|figcaption|table|dl|ul|ol|hr|h[1-6]"
LINE_BREAK_TAGS = "br|tr|dt|dd"
TAG_NAME_BACKREFERENCE = r"\1"


def _tag_pattern(names: str, lookahead: str = "") -> str:
    return rf"{OPEN}(?i:{names})(?=[\s/{CLOSE}]){lookahead}[^{CLOSE}]*+{CLOSE}"


def _element_pattern(names: str, lookahead: str = "") -> str:
    """Build a regex for a closed element with no nested tag of the same name.

    The first group captures the tag name and the last captures the content.
    """
    content = (
        rf"(?:[^{MARK}]++|(?!{_tag_pattern(f'/?{TAG_NAME_BACKREFERENCE}')}){OPEN})*+"
    )
    return f"{_tag_pattern(f'({names})', lookahead)}({content}){_tag_pattern(f'/{TAG_NAME_BACKREFERENCE}')}"


def _attribute_lookahead(name: str) -> str:
    return f"(?={markup.attribute_pattern(name, CLOSE)})"


def _link_rewrites() -> list[tuple[str, str]]:
    """Return the ordered (pattern, replacement) pairs that mark tags and convert links and images."""
    break_tag = _tag_pattern(f"/?(?:{BLOCK_TAGS}|{LINE_BREAK_TAGS}|li)")
    inline_content = f"(?:[^{MARK}{END_OF_LINK}]++|(?!{break_tag}){OPEN})*+"
    rest_of_tag = f"[^{MARK}{CLOSE}]*+{CLOSE}"
    return [
        (
            f"[<{MARK}-{END_OF_LINK}](?:(?<!<)|{markup.NON_RENDERED_MARKUP}|({markup.TAG_CONTENT})>)",
            f"{OPEN}$1{CLOSE}",
        ),
        (r"[\t-\r]\s*+", " "),
        # In an attribute, an entity name without a semicolon is literal text if a letter or digit follows it.
        (
            f"&(?=[A-Za-z0-9]++(?!;))(?=(?>{markup.BARE_ENTITY_NAMES})[A-Za-z0-9]{rest_of_tag})",
            "&amp;",
        ),
        (
            _tag_pattern(
                "img",
                f"{_attribute_lookahead('src')}(?:{_attribute_lookahead('alt')}|)",
            ),
            "![$2]($1)",
        ),
        (
            _element_pattern("a", _attribute_lookahead("href")),
            f"{LINK}$3{END_OF_LINK}$2{END_OF_LINK}",
        ),
        # Markdown links cannot contain blocks. Move outer block tags outside the link and replace inner ones with spaces.
        (
            f"{LINK}((?: ?{break_tag})*+)((?:(?: ?{break_tag})*+(?! ?{END_OF_LINK}){inline_content})*+)"
            f"([^{END_OF_LINK}]*+){END_OF_LINK}([^{END_OF_LINK}]*+){END_OF_LINK}",
            f"$1{LINK}$2{END_OF_LINK}($4)$3",
        ),
        (rf"((?:{LINK}|\G(?!\A)){inline_content}){break_tag}", "$1 "),
    ]


def _convert_emphasis(html: Column) -> Column:
    """Convert closed emphasis elements, innermost first. Most inputs have no end tags left after the first pass."""

    def convert_innermost(text: Column) -> Column:
        return regexp_replace(
            regexp_replace(text, _element_pattern("strong|b"), "**$2**"),
            _element_pattern("em|i"),
            "*$2*",
        )

    def convert_if_changed(acc: Column, _: Column) -> Column:
        return when(acc[0] == acc[1], acc).otherwise(
            array(convert_innermost(acc[0]), acc[0])
        )

    def convert_remaining(text: Column) -> Column:
        end_tags = regexp_extract_all(text, lit(_tag_pattern("/(?:strong|b|em|i)")), 0)
        return aggregate(end_tags, array(text, lit(None)), convert_if_changed)[0]

    return let(convert_innermost(html), convert_remaining)


def _block_rewrites() -> list[tuple[str, str]]:
    any_tag = f"{OPEN}[^{CLOSE}]*+{CLOSE}"
    leading_wrappers = f"(?: |{OPEN}{CLOSE}|{_tag_pattern('p|div|br')})*+"
    return [
        *(
            (_tag_pattern(f"h{level}") + leading_wrappers, f"\n\n{'#' * level} ")
            for level in range(1, 7)
        ),
        (_tag_pattern("li") + leading_wrappers, "\n- "),
        (_tag_pattern(f"/?(?:{BLOCK_TAGS})"), "\n\n"),
        (_tag_pattern(LINE_BREAK_TAGS), "\n"),
        (f"{any_tag}(?: |{any_tag})*+", " "),
        ("  ++", " "),
        (" \n", "\n"),
        ("\n(\n?+)[ \n]++", "\n$1"),
    ]


def html_markdown(html: ColumnOrName) -> Column:
    """Convert HTML to markdown, preserving all visible words in order.

    Headings, paragraphs, list items, emphasis, links and images become their markdown equivalents;
    nested lists are flattened. Other elements and unclosed elements are reduced to their text.
    """
    for pattern, replacement in _link_rewrites():
        html = regexp_replace(html, pattern, replacement)
    html = _convert_emphasis(
        replace(replace(html, lit(LINK), lit("[")), lit(END_OF_LINK), lit("]"))
    )
    for pattern, replacement in _block_rewrites():
        html = regexp_replace(html, pattern, replacement)
    return markup.decode_characters(btrim(html, lit(" \n")))
