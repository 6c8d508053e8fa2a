"""Lenient HTML parsing in the JVM.

The patterns consume markup one token at a time, so that a tag inside a comment, a script or a
quoted attribute is never mistaken for a real one. Quantifiers are possessive: Java runs those
as loops, which avoids a stack overflow on very long posts.
"""

from __future__ import annotations

import json
from functools import cache
from html import entities, unescape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from pressmark.functions import text
from pressmark.functions.columns import ColumnOrName, let

QUOTED = r""""[^"]*+"|'[^']*+'"""
END_OF_NAME = r"(?=[\s/>])"
REST_OF_TAG = rf"(?:[^<>=]++|=\s*+(?:{QUOTED}|[^\s<>]*+))*+"
TAG_CONTENT = rf"/?[A-Za-z]{REST_OF_TAG}"
COMMENT_TEXT = r"(?:[^-]++|-(?!->))*+"
CHARACTER_REFERENCE = (
    r"\A(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))"
)
REPLACEMENT_CHARACTER = "\ufffd"

# These entities account for nearly all character references in practice.
COMMON_ENTITY_NAMES = ("nbsp;", "amp;", "quot;", "lt;", "gt;")
# Legacy entities that need no semicolon, even when followed by letters. The longest match takes precedence.
BARE_ENTITY_NAMES = "|".join(
    sorted(
        (name for name in entities.html5 if not name.endswith(";")),
        key=len,
        reverse=True,
    )
)
BARE_REFERENCE = rf"\A(?![A-Za-z0-9]*+=)(?:{BARE_ENTITY_NAMES})"


def _raw_element_pattern(name: str) -> str:
    end_tag = f"/{name}{END_OF_NAME}"
    return rf"(?i:{name}{END_OF_NAME}{REST_OF_TAG}>(?:[^<]++|<(?!{end_tag}))*+(?:<[^>]*+>?)?)"


# Matches non-rendered markup after its opening "<": comments, scripts, styles and declarations.
NON_RENDERED_MARKUP = rf"!---?>|!--{COMMENT_TEXT}(?:-->)?|{_raw_element_pattern('script')}|{_raw_element_pattern('style')}|[!?][^<>]*+>"
MARKUP = rf"<(?:{NON_RENDERED_MARKUP}|{TAG_CONTENT}>)"


def _extract_markup(html: ColumnOrName, target_pattern: str) -> Column:
    """Extract the first capture group of each markup token matching ``target_pattern``, in document order."""
    pattern = rf"\G(?:[^<]++|(?!{target_pattern})(?:{MARKUP}|<))*+{target_pattern}"
    return regexp_extract_all(html, lit(pattern), 2)


def extract_start_tags(html: ColumnOrName, *names: str) -> Column:
    """Extract the text between the angle brackets of each start tag whose name is in ``names``."""
    return _extract_markup(
        html, rf"<((?i:{'|'.join(names)}){END_OF_NAME}{REST_OF_TAG})>"
    )


def comments(html: ColumnOrName) -> Column:
    """Extract the text of each closed comment outside scripts and styles."""
    return _extract_markup(html, f"<!--(?!-?>)({COMMENT_TEXT})-->")


def attribute_pattern(name: str, tag_end: str = ">") -> str:
    """Build a regex that starts after a tag's name and captures the value of the first ``name`` attribute."""
    unquoted = rf"[^\s{tag_end}]*+"
    other_attribute = rf"(?!(?i:{name})[\s/=])[^\s/={tag_end}]++(?:\s*+=\s*+(?:{QUOTED}|{unquoted}))?+"
    value = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|{unquoted})"""
    return rf"(?:[\s/]++|{other_attribute})*+(?i:{name})\s*+=\s*+{value}"


def attribute(tag: Column, name: str) -> Column:
    """Return the raw attribute value of a tag from :func:`extract_start_tags`, or an empty string if absent."""
    return regexp_extract(tag, r"\A[^\s/]++" + attribute_pattern(name), 1)


@cache
def _named_entities_json() -> str:
    """Return the HTML5 named entities as JSON. Spark map lookups are linear, so common names come first."""
    return json.dumps(
        {name: entities.html5[name] for name in COMMON_ENTITY_NAMES} | entities.html5
    )


def _decode_numeric_reference(code: Column) -> Column:
    """Decode a numeric character reference as browsers do, treating 128 to 159 as Windows-1252."""
    windows_1252_chars = "".join(unescape(f"&#{number};") for number in range(128, 160))
    is_valid_code_point = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return (
        when(
            code.between(128, 159), substr(lit(windows_1252_chars), code - 127, lit(1))
        )
        .when(is_valid_code_point, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
        .otherwise(REPLACEMENT_CHARACTER)
    )


def _decode_reference(reference: Column) -> Column:
    """Decode a reference without its ampersand, such as ``amp;`` or ``#x41;``. Return null if it is unknown."""
    code_from_hex = conv(
        regexp_extract(reference, r"(?i)#x0*([0-9a-f]{1,6});?\z", 1), 16, 10
    )
    code = coalesce(code_from_hex, btrim(reference, lit("#;"))).try_cast("int")
    named_entity = try_element_at(
        from_json(lit(_named_entities_json()), "map<string,string>"), reference
    )
    return when(reference.startswith("#"), let(code, _decode_numeric_reference)).when(
        reference != "", named_entity
    )


def decode_characters(escaped: ColumnOrName) -> Column:
    """Decode named and numeric character references in a single pass, leaving unknown ones unchanged."""

    def decode_segment(segment: Column) -> Column:
        def decode_prefix(reference: Column) -> Column:
            return concat(
                _decode_reference(reference), substr(segment, length(reference) + 1)
            )

        full_match, bare_match = (
            regexp_extract(segment, pattern, 0)
            for pattern in (CHARACTER_REFERENCE, BARE_REFERENCE)
        )
        return coalesce(
            let(full_match, decode_prefix),
            let(bare_match, decode_prefix),
            concat(lit("&"), segment),
        )

    segments = transform(
        split(escaped, "&"),
        lambda segment, i: when(i > 0, decode_segment(segment)).otherwise(segment),
    )
    return array_join(segments, "")


def prose(html: ColumnOrName) -> Column:
    """Extract the visible text, replacing markup with spaces and collapsing whitespace."""
    return text.collapse_whitespace(
        decode_characters(regexp_replace(html, MARKUP, " "))
    )
