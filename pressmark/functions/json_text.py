"""SQL expressions that parse JSON text one nesting level at a time.

Unlike a variant, raw text has no limit on depth, size, or key and number length, and it preserves member order.
The functions take and return SQL expression strings, so they can also be used in the body of a SQL UDF.
"""

from __future__ import annotations

import re

STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches through the end of the next JSON string, provided that all strings so far are well formed.
NEXT_VALID_STRING = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
# Strict parsing for Spark's JSON reader. It skips values without recursion. Its key length limit is not configurable.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
UNLIMITED_OPTIONS = STRICT_OPTIONS | dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
MAX_KEY_LENGTH = 50_000
PATH_STEP = r"""\.[^.\[]++|\[(?:[0-9]++|\x27[^\x27]*+\x27|"[^"]*+")\]"""

_OPTIONS_SQL = "map({})".format(
    ", ".join(f"'{name}', '{value}'" for name, value in UNLIMITED_OPTIONS.items())
)
_WHITESPACE_SQL = r"' \t\r\n'"
# Valid JSON never contains this control character unescaped, so it is a safe delimiter.
_DELIMITER_SQL = r"'\u0001'"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + re.sub(r"['\\$\x00-\x1f]", lambda match: rf"\u{ord(match[0]):04x}", text)
        + "'"
    )


def bind(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once, no matter how many times ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def is_valid(text: str) -> str:
    """Check whether the text is exactly one JSON value; false for null.

    The text is embedded both as an object member and as an array element, and each time the parser must reach a
    sentinel hash placed after it. If the text is long enough to contain an oversized key, its strings are emptied first.
    """
    sanitized = f"""IF(octet_length({text}) > {MAX_KEY_LENGTH},
                      regexp_replace({text}, r'{NEXT_VALID_STRING}', '$1""'), {text})"""
    sentinel_checks = (
        f"""from_json('{{"value":{opening}' || {sanitized} || '{closing},"seal":' || xxhash64({text}) || '}}',
                      'seal bigint', {_OPTIONS_SQL}).seal <=> xxhash64({text})"""
        for opening, closing in ("  ", "[]")
    )
    return f"({' AND '.join(sentinel_checks)})"


def root(text: str) -> str:
    """Return the root *value*, meaning valid JSON with surrounding whitespace trimmed; null for invalid JSON."""
    return f"IF({is_valid(text)}, btrim({text}, {_WHITESPACE_SQL}), NULL)"


def json_type(value: str) -> str:
    """Return the value's JSON type: string, number, boolean, null, array or object."""
    return f"""CASE left({value}, 1) WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def decode_string(string: str) -> str:
    """Unquote and unescape a JSON string value."""
    unescaped = f"from_json('[' || {string} || ']', 'array<string>', {_OPTIONS_SQL})[0]"
    return rf"IF(contains({string}, '\\'), {unescaped}, substr({string}, 2, length({string}) - 2))"


def _comma_positions(tokens: str) -> str:
    return f"array_compact(transform({tokens}, (mark, place) -> IF(mark = ',', place, NULL)))"


def _split_top_level(contents: str) -> str:
    """Split the contents of an object or array on top-level commas.

    A comma's depth is its index among commas and opening brackets minus its index among commas and closing
    brackets. This avoids a stateful loop and runs in linear time.
    """
    open_indices, close_indices = (
        _comma_positions(f"regexp_extract_all(bare, r'[,{brackets}]', 0)")
        for brackets in (r"\[{", r"\]}")
    )
    without_strings = f"regexp_replace({contents}, r'{STRING}', '')"
    depths = bind(
        "bare",
        without_strings,
        f"zip_with({open_indices}, {close_indices}, (opened, closed) -> opened - closed)",
    )
    segments = f"""regexp_extract_all({contents}, r'(?:[^,"]++|{STRING})++', 0)"""
    append_delimiter = f"(stretch, depth) -> stretch || CASE WHEN depth = 0 THEN {_DELIMITER_SQL} WHEN depth > 0 THEN ',' ELSE '' END"
    return f"array_remove(split(array_join(zip_with({segments}, {depths}, {append_delimiter}), ''), {_DELIMITER_SQL}), '')"


def members(value: str) -> str:
    """Return an array of (key, value) for an object or array (keyed by 0-based index); null for other types."""
    key = bind(
        "spelled", f"regexp_extract(piece, r'{STRING}', 0)", decode_string("spelled")
    )
    entry = rf"({key} AS key, btrim(regexp_extract(piece, r'(?s){STRING}\s*+:(.*+)'), {_WHITESPACE_SQL}) AS value)"
    element = f"(string(place) AS key, btrim(piece, {_WHITESPACE_SQL}) AS value)"
    raw_members = bind(
        "inside",
        f"btrim(substr({value}, 2, length({value}) - 2), {_WHITESPACE_SQL})",
        _split_top_level("inside"),
    )
    parsed_members = f"transform({raw_members}, (piece, place) -> IF(startswith({value}, '{{'), {entry}, {element}))"
    return f"IF(left({value}, 1) IN ('{{', '['), {parsed_members}, NULL)"


def at(text: str, path: str) -> str:
    """Extract the value at a path such as ``$.a[0]['b c']``; null for invalid JSON or a missing or malformed path."""
    steps = rf"IF({path} RLIKE r'\A\$(?:{PATH_STEP})*+\z', regexp_extract_all({path}, r'{PATH_STEP}', 0), NULL)"
    is_index = r"(step RLIKE r'\A\[[0-9]')"
    key = f"""CASE WHEN {is_index} THEN regexp_extract(step, '0*([0-9]+)')
        WHEN startswith(step, '.') THEN substr(step, 2) ELSE substr(step, 3, length(step) - 4) END"""
    child = f"get(filter({members('parent')}, child -> child.key = {key}), 0).value"
    descend = (
        f"(parent, step) -> IF({is_index} = startswith(parent, '['), {child}, NULL)"
    )
    return f"aggregate({steps}, {root(text)}, {descend})"


def truncate_depth(text: str, max_depth: int) -> str:
    """Empty the containers nested deeper than ``max_depth`` in valid JSON, and replace oversized keys with hashes.

    The text is split after every bracket, and each segment's depth is derived from the opening brackets before it.
    """
    segments = (
        rf"""regexp_extract_all({text}, r'(?:[^\[\]{{}}"]++|{STRING})*+(?:.|\z)', 0)"""
    )
    markers = "flatten(transform(pieces, piece -> IF(right(piece, 1) IN ('[', '{'), array(',', '['), array(','))))"
    depths = f"transform({_comma_positions(markers)}, (place, number) -> 2 * place - 3 * number)"
    closing_bracket = "translate(right(piece, 1), '[{', '')"
    truncate_segment = f"(piece, depth) -> CASE WHEN depth <= {max_depth} THEN piece WHEN depth = {max_depth + 1} THEN {closing_bracket} END"
    truncated = bind(
        "pieces",
        segments,
        f"array_join(zip_with(pieces, {depths}, {truncate_segment}), '')",
    )
    tokens = rf"""regexp_extract_all({truncated}, r'{STRING}(?:\s*+:)?|[^"]++', 0)"""
    is_long_key = f"octet_length(token) > {MAX_KEY_LENGTH} AND startswith(token, '\"') AND endswith(token, ':')"
    return f"""array_join(transform({tokens}, token -> IF({is_long_key}, '"' || md5(token) || '":', token)), '')"""
