"""Jobs that validate a JSON column against a JSON Schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pressmark.functions.json_schema import Schema
from pressmark.operators.charts import CHART_TYPES
from pressmark.operators.validation import schema_violations
from pressmark.sources.tables import Database, store

CHART_CONFIG_SCHEMA = {
    "type": "object",
    "required": ["version", "dimensions"],
    "properties": {
        "version": {"type": "integer", "minimum": 1},
        "dimensions": {
            "type": "array",
            "minItems": 1,
            "items": {
                "type": "object",
                "required": ["axis", "variableId"],
                "properties": {
                    "axis": {"enum": ["x", "y", "size"]},
                    "variableId": {"type": "integer"},
                    "display": {
                        "type": "object",
                        "properties": {"decimals": {"type": "integer", "maximum": 2}},
                    },
                },
            },
        },
        "type": {"enum": list(CHART_TYPES)},
        "keywords": {"type": "array", "items": {"type": "string", "minLength": 1}},
        "minTime": {"anyOf": [{"type": "integer"}, {"const": "earliest"}]},
        "yAxis": {
            "type": "object",
            "properties": {"min": {"type": "number"}, "max": {"type": "number"}},
            "additionalProperties": False,
        },
    },
}
BLOCKS_SCHEMA = {"type": "array", "items": {"$ref": "#/$defs/block"}}
DOCUMENT_SCHEMA = {
    "type": "object",
    "required": ["title", "body"],
    "properties": {"title": {"type": "string", "minLength": 1}, "body": BLOCKS_SCHEMA},
    "$defs": {
        "block": {
            "type": "object",
            "required": ["type"],
            "dependentRequired": {"src": ["alt"]},
            "properties": {
                "type": {
                    "enum": ["heading", "text", "list", "chart", "image", "section"]
                },
                "level": {"type": "integer", "minimum": 1, "maximum": 6},
                "alt": {"type": "string", "minLength": 1},
                "blocks": BLOCKS_SCHEMA,
            },
        }
    },
}


def validate_json_schema(
    spark: SparkSession,
    folder: str,
    table: str = "charts",
    column: str = "config",
    schema: Mapping[str, Any] = CHART_CONFIG_SCHEMA,
    ignored: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Validate a JSON column against a JSON Schema and write each violation with the invalid value's JSON Pointer.

    Schemas with unsupported keywords, such as ``format``, are rejected unless those keywords are in ``ignored``.
    """
    db = Database(spark, folder)
    if column not in db[table].columns or not (key := db.catalog[table].key):
        raise ValueError(f"{table} needs a key and the column {column}")
    violations_df = schema_violations(
        db.for_parsing(table), [key], column, Schema(schema, ignored)
    )
    return store(violations_df, "schema_violations", output)


def validate_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate documents, including nested sections, and write the violations that affect rendering.

    Checks for missing titles and bodies, unknown block types, invalid heading levels and images without alt text.
    """
    return validate_json_schema(
        spark, folder, "posts_gdocs", "content_json", DOCUMENT_SCHEMA, output=output
    )
