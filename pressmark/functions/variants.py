"""Strictly typed JSON accessors built on Spark's variant type.

Spark's built-in accessors coerce types, so the string "3" is accepted as an integer. These
return null unless the value has the requested JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    isnotnull,
    left,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from pressmark.functions.columns import ColumnOrName, as_column, let, evaluate_once
from pressmark.functions.json_text import (
    MAX_KEY_LENGTH,
    NEXT_VALID_STRING,
    STRICT_OPTIONS,
    STRING,
    UNLIMITED_OPTIONS,
    truncate_depth,
)

# Variants are limited to about 1000 nesting levels or digits, and 16 MiB. Inputs below these sizes cannot exceed that.
MAYBE_TOO_DEEP, MAYBE_TOO_LARGE = 1000, 2**21
TRUNCATION_DEPTH = 100


def _try_parse_variant(json_text: ColumnOrName) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value within variant limits.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the text
    is wrapped in an array with its own hash, and is valid only if the hash is the second element.
    """
    checksum = xxhash64(json_text)
    wrapped = try_parse_json(
        concat(lit("["), json_text, lit(","), checksum.cast("string"), lit("]"))
    )
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == checksum, at(pair, "$[0]")
        ),
    )


def _is_fully_consumed(
    json_text: ColumnOrName, options: Mapping[str, str], brackets: str = "  "
) -> Column:
    """Check whether the JSON parser reaches a hash appended to the text, as in :func:`_try_parse_variant`."""
    checksum, (opening, closing) = xxhash64(json_text), brackets
    parts = (
        lit(f'{{"value":{opening}'),
        json_text,
        lit(f'{closing},"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    return from_json(concat(*parts), "seal bigint", options)["seal"].eqNullSafe(
        checksum
    )


def _is_single_value(json_text: ColumnOrName) -> Column:
    """Check for exactly one JSON value by parsing the text as both an object member's value and an array element.

    If the text could contain a key over the parser's length limit, its strings are emptied first.
    """
    with_empty_strings = regexp_replace(json_text, NEXT_VALID_STRING, '$1""')
    parser_input = when(
        octet_length(json_text) > MAX_KEY_LENGTH, with_empty_strings
    ).otherwise(as_column(json_text))
    return _is_fully_consumed(parser_input, UNLIMITED_OPTIONS) & _is_fully_consumed(
        parser_input, UNLIMITED_OPTIONS, "[]"
    )


def _is_oversized(json_text: ColumnOrName) -> Column:
    """Check whether text that failed to parse as a variant is valid JSON that exceeds variant limits."""
    size = octet_length(json_text)
    exceeds_limits = (size > MAYBE_TOO_LARGE) | ~_is_fully_consumed(
        json_text, STRICT_OPTIONS
    )
    return (size > MAYBE_TOO_DEEP) & exceeds_limits & _is_single_value(json_text)


def _raise_oversized_error(json_text: ColumnOrName) -> Column:
    return raise_error(
        concat(
            lit("JSON too deep or too large for typed access: "),
            left(json_text, lit(80)),
        )
    )


def parse(json_text: ColumnOrName) -> Column:
    """Parse JSON as a variant, returning null if it is invalid. Valid JSON that exceeds variant limits raises an error."""
    return coalesce(
        _try_parse_variant(json_text),
        when(_is_oversized(json_text), _raise_oversized_error(json_text)),
    )


def parse_fields(json_text: ColumnOrName) -> Column:
    """Parse like :func:`parse`, for reading scalars and sizes at known paths regardless of nesting depth or key length.

    JSON that exceeds variant limits is retried in truncated form, which preserves the values at those paths.
    """
    truncated = call_function(
        "transform",
        array(json_text),
        expr(f"whole -> {truncate_depth('whole', TRUNCATION_DEPTH)}"),
    )

    def attempt_parse(acc: Column, is_retry: Column) -> Column:
        candidate = when(~is_retry, as_column(json_text)).when(
            _is_oversized(json_text), truncated[0]
        )
        parsed = let(
            candidate,
            lambda x: coalesce(
                _try_parse_variant(x),
                when(is_retry & x.isNotNull(), _raise_oversized_error(x)),
            ),
        )
        return coalesce(acc, parsed)

    return aggregate(lit([False, True]), lit(None).cast("variant"), attempt_parse)


def parse_json_column(rows: DataFrame, column: str) -> DataFrame:
    """Replace a JSON string column with its :func:`parse_fields` result, evaluated once however often it is referenced."""
    return rows.withColumn(column, evaluate_once(parse_fields(column)))


def is_valid(json_text: ColumnOrName) -> Column:
    """Check whether the text is valid JSON, regardless of depth or size. Return null for null input."""
    return when(isnotnull(json_text), _is_single_value(json_text))


def compact(json_text: ColumnOrName) -> Column:
    """Minify valid JSON by removing whitespace outside strings, leaving everything else unchanged."""
    return regexp_replace(json_text, rf"({STRING})|\s++", "$1")


def at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a path such as ``$.a[0]``. The result is SQL null only if the path is absent."""
    return try_variant_get(value, path, "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the variant's JSON type: string, number, boolean, null, array or object."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_names |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")
    type_by_prefix = create_map(
        *(lit(item) for pair in type_names.items() for item in pair)
    )
    return try_element_at(type_by_prefix, substring(schema_of_variant(value), 1, 3))


def _get_if_type(value: ColumnOrName, path: str, sql_type: str) -> Column:
    return when(
        schema_of_variant(at(value, path)) == sql_type,
        try_variant_get(value, path, sql_type),
    )


def string_at(value: ColumnOrName, path: str = "$") -> Column:
    return _get_if_type(value, path, "STRING")


def integer_at(value: ColumnOrName, path: str = "$") -> Column:
    return _get_if_type(value, path, "BIGINT")


def boolean_at(value: ColumnOrName, path: str = "$") -> Column:
    return _get_if_type(value, path, "BOOLEAN")


def number_at(value: ColumnOrName, path: str = "$") -> Column:
    would_be_coerced = schema_of_variant(at(value, path)).isin("STRING", "BOOLEAN")
    return when(~would_be_coerced, try_variant_get(value, path, "double"))


def array_at(value: ColumnOrName, path: str = "$") -> Column:
    return try_variant_get(value, path, "array<variant>")


def object_at(value: ColumnOrName, path: str = "$") -> Column:
    return try_variant_get(value, path, "map<string,variant>")
