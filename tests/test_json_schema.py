"""Tests for JSON Schema validation against hand-written expected results. All documents are synthetic."""

import json

import pytest

from pressmark.errors import InvalidSchemaError
from pressmark.functions.json_schema import Schema
from pressmark.operators.validation import schema_violations
from pressmark.plans.schemas import jobs
from tests.support import physical_plan, collect_tuples

HAS_POSITIVE_A = {"required": ["a"], "properties": {"a": {"minimum": 1}}}
# Each case pairs a schema with JSON values and their expected violations, formatted as "path keyword".
CASES = [
    (
        {"type": "integer"},
        {
            "1": [],
            "-1.00": [],
            "1e2": [],
            "9" * 60: [],
            "1.5": [" type"],
            '"1"': [" type"],
        },
    ),
    (
        {"type": ["null", "boolean"]},
        {"null": [], "false": [], "0": [" type"], '"null"': [" type"], "[]": [" type"]},
    ),
    (
        {"enum": ["it's ${a}", 2, None]},
        {r'"it\u0027s ${a}"': [], "2.0": [], "null": [], '"2"': [" enum"]},
    ),
    (
        {"const": {"a": [1, "x"], "b": True}},
        {'{ "b": true, "a": [1.0, "x"] }': [], '{"a": [1, "x"]}': [" const"]},
    ),
    (
        {"minimum": 1, "exclusiveMaximum": 2.5},
        {"1": [], '"0"': [], "0.99": [" minimum"], "2.5": [" exclusiveMaximum"]},
    ),
    (
        {"maximum": 2**53},
        {str(2**53): [], str(2**53 + 1): [" maximum"], "1e999": [" maximum"]},
    ),
    ({"multipleOf": 0.1}, {"0.3": [], "7": [], "0.35": [" multipleOf"]}),
    (
        {"maxLength": 1, "pattern": r"^\S"},
        {r'"\ud83c\udf32"': [], "10": [], r'"\ta"': [" maxLength", " pattern"]},
    ),
    (
        {"minItems": 1, "uniqueItems": True},
        {'[1, "1"]': [], "[ ]": [" minItems"], "[[1], [1.0]]": [" uniqueItems"]},
    ),
    (
        {"prefixItems": [{"type": "string"}], "items": False},
        {'["a,]"]': [], '{"0": 1}': [], "[1, [2, 3]]": ["/0 type", "/1 items"]},
    ),
    (
        {"contains": {"const": 1}, "maxContains": 1},
        {"[0, 1]": [], "[]": [" contains"], "[1, 1]": [" maxContains"]},
    ),
    (
        {"required": ["a/b", "c"]},
        {
            '{"a/b": null, "c": 0}': [],
            "[]": [],
            "{}": ["/a~1b required", "/c required"],
        },
    ),
    (
        {
            "properties": {"a": True},
            "patternProperties": {"^x": {"type": "null"}},
            "additionalProperties": False,
        },
        {
            r'{"a": 1, "x1": null}': [],
            "[1]": [],
            '{"x": 1, "~": {}}': ["/x type", "/~0 additionalProperties"],
        },
    ),
    (
        {
            "propertyNames": {"maxLength": 1},
            "maxProperties": 1,
            "dependentRequired": {"a": ["b"]},
        },
        {
            r'{"\"": 1}': [],
            '{"a": 1, "cc": 2}': [
                " maxProperties",
                " propertyNames",
                "/b dependentRequired",
            ],
        },
    ),
    (
        {"anyOf": [{"type": "string"}, {"type": "array", "items": HAS_POSITIVE_A}]},
        {
            '""': [],
            '[{"a": 1}]': [],
            '[{"a": 1}, {"a": 0}]': [" anyOf"],
            "[{}]": [" anyOf"],
            "1": [" anyOf"],
        },
    ),
    (
        {"oneOf": [{"minimum": 0}, {"maximum": 5}], "not": {"const": 9}},
        {"-1": [], "3": [" oneOf"], "9": [" not"]},
    ),
    (
        {"allOf": [{"minimum": 1}, {"minimum": 2}, {"$ref": "#/$defs/a~1b"}]},
        {"2": [], "0.5": [" minimum", " type"]},
    ),
    (
        {
            "if": HAS_POSITIVE_A,
            "then": {"required": ["b"]},
            "else": False,
            "dependentSchemas": {"c": {"type": "null"}},
        },
        {
            '{"a": 1, "b": 1}': [],
            '{"a": 1, "c": 1}': [" type", "/b required"],
            "{}": [" else"],
        },
    ),
]


def test_validates_all_supported_keywords(spark):
    schema = {
        "properties": {
            str(case_id): subschema for case_id, (subschema, _) in enumerate(CASES)
        }
    }
    schema |= {
        "$schema": "https://json-schema.org/draft/2020-12/schema",
        "$defs": {"a/b": {"type": "integer"}},
    }
    expected = {
        f' {{"{case_id}" :\n{value} }} ': [
            f"/{case_id}{violation}" for violation in violations
        ]
        for case_id, (_, values) in enumerate(CASES)
        for value, violations in values.items()
    }
    expected |= {
        text: [" json"] for text in (None, "", "{", "{} {}", "{'a': 1}", "NaN", "[1,]")
    }
    df = spark.createDataFrame(
        [(text, text) for text in expected], "value string, members string"
    ).coalesce(1)
    violations_df = schema_violations(df, ["value"], "members", Schema(schema))
    actual = {text: [] for text in expected}
    for text, path, keyword in collect_tuples(violations_df):
        actual[text].append(f"{path} {keyword}")
    assert actual == expected
    assert "Python" not in physical_plan(violations_df)


@pytest.mark.parametrize(
    "schema",
    [
        {"properties": {"a": {"items": {"format": "email"}}}},
        {"anyOf": [{"unevaluatedProperties": False}]},
        {"$ref": "https://example.org/other.json"},
        {"$ref": "#/$defs/missing"},
        {"allOf": [{"$ref": "#"}]},
        {"not": {"items": {"$ref": "#"}}},
        {"$schema": "http://json-schema.org/draft-04/schema#"},
        {"type": "whole"},
        {"minimum": "1; --"},
        {"items": [{}]},
    ],
)
def test_rejects_invalid_or_unsupported_schema(spark, schema):
    with pytest.raises(InvalidSchemaError):
        schema_violations(
            spark.sql("SELECT 1 AS id, '{}' AS text"), ["id"], "text", Schema(schema)
        )


def test_writes_violations_for_configs_with_deep_nesting_or_long_keys(
    spark, tables, tmp_path
):
    long_key = "k" * 60_000
    deep_json = "[" * 1200 + "]" * 1200
    configs = [
        '{"version": 1, "dimensions": [{"axis": "x", "variableId": 3}], "minTime": "earliest"}',
        f'{{"version": 0, "dimensions": [{{"axis": 1, "display": {{"decimals": 2.5, "more": {deep_json}}}}}]}}',
        json.dumps({"version": 1, "dimensions": [], "yAxis": {long_key: 1}}),
    ]
    folder = tables(
        charts=[
            {"chart_id": key, "config": config} for key, config in enumerate(configs)
        ]
    )
    violations_df = jobs.validate_json_schema(spark, folder, output=str(tmp_path))
    assert collect_tuples(violations_df) == [
        (1, "/dimensions/0/axis", "enum"),
        (1, "/dimensions/0/display/decimals", "maximum"),
        (1, "/dimensions/0/display/decimals", "type"),
        (1, "/dimensions/0/variableId", "required"),
        (1, "/version", "minimum"),
        (2, "/dimensions", "minItems"),
        (2, f"/yAxis/{long_key}", "additionalProperties"),
    ]
    assert all(str(tmp_path) in file for file in violations_df.inputFiles())


def test_recursive_schema_validates_nested_values(spark, tables):
    schema = {"type": ["array", "string"], "items": {"$ref": "#"}, "format": "uri"}
    folder = tables(
        sources=[
            {"source_id": 1, "description": '[1, "a", ' + "[" * 20 + "2" + "]" * 21}
        ]
    )
    violations_df = jobs.validate_json_schema(
        spark, folder, "sources", "description", schema, ignored=["format"]
    )
    assert collect_tuples(violations_df) == [
        (1, "/0", "type"),
        (1, "/2" + "/0" * 20, "type"),
    ]
