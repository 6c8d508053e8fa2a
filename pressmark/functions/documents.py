"""Column expressions for nested JSON documents: plain text, Markdown, links, leaf values and pretty-printing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pressmark.functions import json_walk, text, variants
from pressmark.functions.columns import ColumnOrName
from pressmark.functions.json_text import STRING, UNLIMITED_OPTIONS
from pressmark.functions.json_walk import indent, map_documents, split_batches

LEAF_TYPE = pa.struct(
    {
        "path": "string",
        "json_type": "string",
        "text_value": "string",
        "number_value": "double",
    }
)
BLOCK_URL_TYPE = pa.struct({"block_type": "string", "url": "string"})


def extract_strings_by_key(json_text: ColumnOrName, key: str) -> Column:
    """Extract the decoded string values of an alphanumeric key at any depth; null for invalid JSON.

    Parsing as a variant would sort the keys, so this matches the raw text to preserve document order.
    In valid JSON, a quote preceded by a brace or comma and followed by a letter always opens a string.
    """
    key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)
    matches = regexp_extract_all(
        json_text, lit(rf'[{{,]\s*+"{key_pattern}"\s*+:\s*+({STRING})')
    )
    json_array = concat(lit("["), array_join(matches, ","), lit("]"))
    decoded = from_json(json_array, "array<string>", UNLIMITED_OPTIONS)
    return when(variants.is_valid(json_text), decoded)


def prose(json_text: ColumnOrName) -> Column:
    """Extract the document's visible text; null for invalid JSON."""
    return text.collapse_whitespace(
        array_join(extract_strings_by_key(json_text, "text"), " ")
    )


def _apply_json_udf(
    json_text: ColumnOrName, convert: Callable[[Any], Any], result_type: pa.DataType
) -> Column:
    @arrow_udf(from_arrow_type(result_type))
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield map_documents(convert, batch, result_type)

    return convert_batches(json_text)


def blocks_markdown(json_text: ColumnOrName) -> Column:
    """Render a document as Markdown for search; null unless it is an object with a ``body`` array."""
    return _apply_json_udf(json_text, json_walk.markdown, pa.string())


def leaves(json_text: ColumnOrName) -> Column:
    """Flatten a document into an array of (path, json_type, text_value, number_value); null for invalid JSON."""
    return _apply_json_udf(json_text, json_walk.leaves, pa.list_(LEAF_TYPE))


def addresses(json_text: ColumnOrName) -> Column:
    """Extract an array of (block_type, url), one per object with a URL; null for invalid JSON."""
    return _apply_json_udf(json_text, json_walk.addresses, pa.list_(BLOCK_URL_TYPE))


def indent_json(compact_json: ColumnOrName, width: int = 2) -> Column:
    """Pretty-print compact JSON with one member or element per line."""

    @arrow_udf("string")
    def indent_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield pa.array(
                [value and indent(value, width) for value in batch.to_pylist()],
                pa.string(),
            )

    return indent_batches(compact_json)
