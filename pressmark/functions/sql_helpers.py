"""JSON, regex and URL helpers for ad hoc SQL queries.

They are SQL functions, which Spark inlines into the plan, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import SparkSession

from pressmark.functions import json_text, text, urls
from pressmark.functions.variants import MAYBE_TOO_DEEP
from pressmark.session import run_concurrently
from pressmark.site import Site

# Parse `document` together with its hash as a variant, for the same strict validation as variants.parse.
_GUARDED_PARSE_SQL = (
    "try_parse_json('[' || document || ',' || xxhash64(document) || ']')"
)
# The capture group index `part` defaults to the first group, or the whole match if `pattern` has none. Quoted
# literals, escapes and character classes are masked before checking for a capture group.
_REGEX_GROUP_SQL = r"""coalesce(part, int(regexp_like(
    regexp_replace(pattern, r'(?s)\\Q.*?(?:\\E|\z)|\\.|\[\^?\]?(?:\\.|[^\]\\])*\]', '_'),
    r'\((?!\?)|\(\?<[A-Za-z]')))"""


def _build_json_helper(
    sql_type: str, condition: str, if_oversized: str = "NULL"
) -> str:
    """Build a typed JSON accessor definition. Documents exceeding variant limits fall back to text-based extraction."""

    def build_cast_sql(variant: str, default: str = "NULL") -> str:
        case_sql = f"CASE WHEN found IS NULL THEN {default} WHEN {condition} THEN try_cast(found AS {sql_type}) END"
        return json_text.bind("found", variant, case_sql)

    from_variant = build_cast_sql(
        "try_variant_get(try_variant_get(pair, '$[0]'), path)"
    )
    from_text = json_text.bind(
        "raw",
        json_text.at("document", "path"),
        build_cast_sql("try_parse_json(raw)", if_oversized),
    )
    value = f"""CASE WHEN try_variant_get(pair, '$[1]', 'bigint') = xxhash64(document) THEN {from_variant}
        WHEN octet_length(document) > {MAYBE_TOO_DEEP} THEN {from_text} END"""
    return f"(document STRING, path STRING) RETURNS {sql_type} RETURN {json_text.bind('pair', _GUARDED_PARSE_SQL, value)}"


def _json_members_sql() -> str:
    value = f"""IF(startswith(entry.value, '"'), {json_text.decode_string("entry.value")}, nullif(entry.value, 'null'))"""
    row_lambda = f"(entry, number) -> (number, entry.key, {json_text.json_type('entry.value')}, {value})"
    entries = json_text.bind(
        "container", json_text.at("document", "path"), json_text.members("container")
    )
    return f"transform({entries}, {row_lambda})"


def _build_table_helpers(
    name: str, parameters: str, columns: str, generator: str, array: str
) -> dict[str, str]:
    """Define a table function that explodes an array, and an ``_outer`` version that emits nulls if there are no elements.

    Spark evaluates a generator-only body per row, but then treats even a left lateral join as an inner join.
    That is safe only for the ``_outer`` version. The regular version has a filter, which forces Spark to plan a join.
    """
    signature = f"({parameters}) RETURNS TABLE (position INT, {columns}) RETURN"
    column_names = ", ".join(column.split()[0] for column in columns.split(", "))
    query = f"SELECT {generator}_outer({array}) AS (position, {column_names})"
    return {
        name: f"{signature} SELECT * FROM ({query}) WHERE position IS NOT NULL",
        f"{name}_outer": f"{signature} {query}",
    }


TABLE_HELPERS = {
    **_build_table_helpers(
        "json_members",
        "document STRING, path STRING DEFAULT '$'",
        "member STRING, json_type STRING, value STRING",
        "inline",
        _json_members_sql(),
    ),
    **_build_table_helpers(
        "pattern_matches",
        "subject STRING, pattern STRING, part INT DEFAULT 0",
        "matched STRING",
        "posexplode",
        "regexp_extract_all(subject, pattern, part)",
    ),
    **_build_table_helpers(
        "pattern_pieces",
        "subject STRING, pattern STRING",
        "piece STRING",
        "posexplode",
        "split(subject, pattern)",
    ),
}


def _helper_definitions(site: Site) -> dict[str, str]:
    trimmed_url = f"regexp_replace(url, r'{text.OUTER_SPACE}', '')"
    return {
        "json_extract": _build_json_helper("STRING", "true", if_oversized="raw"),
        "json_string": _build_json_helper(
            "STRING", "schema_of_variant(found) = 'STRING'"
        ),
        "json_integer": _build_json_helper(
            "BIGINT", "schema_of_variant(found) = 'BIGINT'"
        ),
        "json_number": _build_json_helper(
            "DOUBLE", "schema_of_variant(found) NOT IN ('STRING', 'BOOLEAN')"
        ),
        "json_boolean": _build_json_helper(
            "BOOLEAN", "schema_of_variant(found) = 'BOOLEAN'"
        ),
        "pattern_test": "(subject STRING, pattern STRING) RETURNS BOOLEAN RETURN regexp_like(subject, pattern)",
        "pattern_capture": f"""(subject STRING, pattern STRING, part INT DEFAULT NULL) RETURNS STRING
            RETURN nullif(regexp_extract(subject, pattern, {_REGEX_GROUP_SQL}), '')""",
        "pattern_captures": f"""(subject STRING, pattern STRING, part INT DEFAULT NULL) RETURNS ARRAY<STRING>
            RETURN regexp_extract_all(subject, pattern, {_REGEX_GROUP_SQL})""",
        "url_slug": f"""(url STRING) RETURNS STRING
            RETURN nullif(btrim(regexp_extract({trimmed_url}, r'{urls.site_path_pattern(site)}', 1), '/'), '')""",
        "path_slug": """(path STRING) RETURNS STRING
            RETURN nullif(btrim(substring_index(substring_index(path, '?', 1), '#', 1), '/'), '')""",
        **TABLE_HELPERS,
    }


def register_helpers(spark: SparkSession, only: Container[str] | None = None) -> None:
    """Register all helpers, or those named in ``only``, as temporary functions, replacing existing definitions.

    ``json_extract(document, path)`` returns any value as text, while ``json_string``,
    ``json_integer``, ``json_number`` and ``json_boolean`` return only values of their JSON type.
    ``pattern_test``, ``pattern_capture`` and ``pattern_captures`` take a string and a regular
    expression; captures default to its first group, or the whole match if it has none.
    ``url_slug`` takes a URL and ``path_slug`` a logged path. All return null for null input.

    Three table-valued functions are available for ``LATERAL`` joins; they return no rows for null or invalid input.
    ``json_members(document, path)`` returns (position, member, json_type, value) for each object member or array
    element at the path, in order. Strings are decoded and other values are returned as JSON text, which can be
    passed to another helper. ``pattern_matches(subject, pattern, part)`` returns (position, matched) for each match
    or one of its groups, and ``pattern_pieces(subject, pattern)`` returns (position, piece) for the text between matches.
    Each has an outer version, such as ``json_members_outer``, that returns one row of nulls instead of no rows.
    Prefer the outer versions on large tables, since they avoid a shuffle.
    """
    definitions = _helper_definitions(Site.from_session(spark))
    selected = [
        name + definition
        for name, definition in definitions.items()
        if only is None or name in only
    ]
    run_concurrently(
        spark,
        lambda function: spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}"),
        selected,
    )
