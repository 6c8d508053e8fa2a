"""Tests for strict JSON access and the document and config jobs. All invalid JSON is synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from pressmark.functions import documents, json_walk, sql_helpers, variants
from pressmark.operators.charts import DEFAULT_CONFIG
from pressmark.plans.browsing.jobs import format_json, json_rows
from pressmark.plans.charts import jobs as chart_jobs
from pressmark.plans.posts import jobs as post_jobs
from pressmark.plans.search.jobs import search_pages_by_word
from pressmark.plans.snapshots.jobs import validate_snapshot
from tests.support import (
    document_prose,
    evaluate,
    parse_json,
    read_rows,
    collect_tuples,
    split_words,
)
from tests.test_text_and_urls import EXPECTED_SLUGS

VALID_JSON = ["null", " 1 ", '"x"', "[]", '\n{"a": [1.5e3, {"b": null}]}']
INVALID_JSON = [
    "",
    " ",
    "{",
    '{"a":1} x',
    "1,2",
    "1]",
    "[1,]",
    "NaN",
    "01",
    "{'a':1}",
    '"a\tb"',
    "{} {}",
]
INVALID_JSON += ['1,"a":2', '1],"a":[2', '"\\x"']
MIXED_TYPE_JSON = [
    '{"a":"3"}',
    '{"a":3}',
    '{"a":3.0}',
    '{"a":true}',
    '{"a":null}',
    '{"A":3}',
    '{"a":[3]}',
    '{"a":3}}',
    None,
]
EXPECTED_BY_TYPE = {
    "string": ["3", None, None, None, None, None, None, None, None],
    "integer": [None, 3, None, None, None, None, None, None, None],
    "number": [None, 3.0, 3.0, None, None, None, None, None, None],
    "boolean": [None, None, None, True, None, None, None, None, None],
}


@pytest.fixture
def document(tables):
    return lambda content: tables(
        posts_gdocs=[
            {"gdoc_id": "d", "content_json": json.dumps(content)},
            {"gdoc_id": "e"},
        ]
    )


def call_helper(spark, sql_expr: str, values: list) -> list:
    sql_helpers.register_helpers(spark)
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [
        row[0]
        for row in spark.sql(f"SELECT {sql_expr} FROM {{rows}}", rows=df).collect()
    ]


def test_json_validation_is_strict(spark):
    expected = [True] * len(VALID_JSON) + [False] * len(INVALID_JSON)
    assert evaluate(spark, variants.is_valid, [*VALID_JSON, *INVALID_JSON, None]) == [
        *expected,
        None,
    ]
    assert [
        leaves is not None
        for leaves in evaluate(spark, documents.leaves, VALID_JSON + INVALID_JSON)
    ] == expected


@pytest.mark.parametrize("kind", EXPECTED_BY_TYPE)
def test_accessors_return_null_on_type_mismatch(spark, kind):
    accessor = getattr(variants, f"{kind}_at")
    assert (
        evaluate(spark, lambda c: accessor(variants.parse(c), "$.a"), MIXED_TYPE_JSON)
        == EXPECTED_BY_TYPE[kind]
    )
    assert (
        call_helper(spark, f"json_{kind}(value, '$.a')", MIXED_TYPE_JSON)
        == EXPECTED_BY_TYPE[kind]
    )


def test_sql_helpers_for_text(spark):
    assert call_helper(spark, "url_slug(value)", list(EXPECTED_SLUGS)) == list(
        EXPECTED_SLUGS.values()
    )
    assert call_helper(spark, "path_slug(value)", ["/a/b/?c#d", "/", None]) == [
        "a/b",
        None,
        None,
    ]
    assert call_helper(
        spark, "json_extract(value, '$.a')", ['{"a":[3]}', '{"a":3}', "{"]
    ) == ["[3]", "3", None]
    assert call_helper(
        spark, "pattern_capture(value, '([0-9]+)')", ["a12b3", "a", None]
    ) == ["12", None, None]
    assert call_helper(
        spark, "pattern_captures(value, '[0-9]+', 0)", ["a12b3", None]
    ) == [["12", "3"], None]


def test_prose_preserves_document_order(spark):
    expected = {
        r'{"z": {"text": "one"}, "text" : "two\n", "a": [{"text": "\"text\": \"three\\"}]}': 'one two "text": "three\\',
        '{"text": null, "alt": "text", "a": [1, "text"], "context": "no", "b": {"text": {"text": "deep"}}}': "deep",
        r'{"\u0074ext": "caf\u00E9"}': "café",
        '{"text": "cut", "more": ': None,
    }
    assert evaluate(spark, documents.prose, list(expected)) == list(expected.values())


def test_prose_matches_reference_parser(spark, small):
    contents = [row["content_json"] for row in read_rows(small, "posts_gdocs")]
    assert [
        prose or "" for prose in evaluate(spark, documents.prose, contents)
    ] == list(map(document_prose, contents))


def test_leaf_paths_are_json_pointers(spark, document):
    folder = document(
        {"a/b": [1, {}], "~": {"": True}, "n": None, "s": "\ud800é", "e": []}
    )
    assert collect_tuples(post_jobs.json_leaves(spark, folder)) == [
        ("d", "/a~1b/0", "number", None, 1.0),
        ("d", "/a~1b/1", "object", None, None),
        ("d", "/e", "array", None, None),
        ("d", "/n", "null", None, None),
        ("d", "/s", "string", "?é", None),
        ("d", "/~0/", "boolean", "true", None),
    ]


def test_json_rows_explodes_objects_and_arrays(spark, tables):
    texts = [
        '{"a": {"x": "é", "y": null, "z": {"k": [1]}}}',
        '{"a": [true, 2.5]}',
        '{"a": "[1]"}',
        '{"a": [1]',
        None,
    ]
    folder = tables(
        sources=[
            {"source_id": key, "description": text} for key, text in enumerate(texts)
        ]
    )
    assert collect_tuples(json_rows(spark, folder, path="$.a")) == [
        (0, "x", "string", "é"),
        (0, "y", "null", None),
        (0, "z", "object", '{"k":[1]}'),
        (1, "0", "boolean", "true"),
        (1, "1", "number", "2.5"),
    ]


def test_converts_blocks_to_markdown(spark):
    spans = [
        {"text": "a "},
        {"text": "b", "url": "/b"},
        {"text": None},
        {"text": "c", "style": "bold"},
        7,
    ]
    body = [
        {"type": "heading", "level": 2, "text": "Title"},
        {"type": "heading", "text": None},
        {
            "type": "section",
            "blocks": [
                {"type": "heading", "text": "Inner"},
                {"type": "text", "spans": spans},
            ],
        },
        {"type": "list", "items": [{"text": "x"}, {"text": "y"}]},
        {"type": "image", "src": "t.png", "alt": None},
        {"type": "chart", "url": "/grapher/c"},
        {"type": "chart"},
        {"type": "callout", "text": "Note"},
        None,
    ]
    contents = [
        json.dumps({"body": body}),
        '{"body": []}',
        '{"body": {}}',
        "[]",
        "{",
        None,
    ]
    expected = "## Title\n\n# Inner\n\na [b](/b)**c**\n\n- x\n- y\n\n![](t.png)\n\n/grapher/c\n\nNote"
    assert evaluate(spark, documents.blocks_markdown, contents) == [
        expected,
        "",
        None,
        None,
        None,
        None,
    ]


def test_markdown_preserves_all_words(spark, small):
    markdown_by_id = dict(post_jobs.blocks_to_markdown(spark, small).collect())
    for row in read_rows(small, "posts_gdocs"):
        remaining_words = iter(split_words(markdown_by_id[row["gdoc_id"]] or ""))
        assert all(
            word in remaining_words
            for word in split_words(document_prose(row["content_json"]))
        )


def test_traverses_deeply_nested_sections(spark, document):
    block = {
        "type": "text",
        "spans": [{"text": "deep", "url": " /deep "}, {"url": "#top"}, {"url": 3}],
    }
    for _ in range(400):
        block = {"type": "section", "blocks": [block]}
    folder = document(
        {
            "body": [block, {"type": "image", "src": "/i", "url": "/no"}],
            "cover": {"url": "//other.test"},
        }
    )
    assert collect_tuples(post_jobs.document_links(spark, folder), "kind", "url") == [
        ("external_link", "//other.test"),
        ("image", "/i"),
        ("internal_link", "/deep"),
    ]
    assert dict(post_jobs.blocks_to_markdown(spark, folder).collect())["d"].startswith(
        "[deep]"
    )


def test_format_json_preserves_values(spark, small, tables):
    texts = [row["description"] for row in read_rows(small, "sources")] + [
        '{ "a, b" : [ { } , [\n] , "\\" ] " ] }'
    ]
    texts += VALID_JSON + INVALID_JSON
    folder = tables(
        sources=[
            {"source_id": source_id, "description": text}
            for source_id, text in enumerate(texts)
        ]
    )
    for source_id, is_valid, compact, pretty in format_json(spark, folder).collect():
        if not is_valid:
            assert compact is pretty is None
            continue
        value = json.loads(texts[source_id])
        assert json.loads(compact) == json.loads(pretty) == value
        assert "\n" not in compact
        indents = [
            [len(line) - len(line.lstrip(" ")) for line in text.split("\n")]
            for text in (pretty, json.dumps(value, indent=2))
        ]
        assert indents[0] == indents[1]


def test_config_overrides_defaults(spark, small):
    merged = {
        row.chart_id: row
        for row in chart_jobs.config_with_defaults(spark, small).collect()
    }
    for chart in read_rows(small, "charts"):
        config, row = parse_json(chart["config"]), merged[chart["chart_id"]]
        if not isinstance(config, dict):
            assert set(row[1:]) == {None}
            continue
        expected = DEFAULT_CONFIG | config
        assert json.loads(row.config_with_defaults) == expected
        assert row[2:] == (
            len(expected),
            ",".join(key for key in DEFAULT_CONFIG if key not in config),
            expected["type"],
            expected["tab"],
        )


def test_config_validation_reports_each_violated_rule(spark, tables):
    valid_config = {"dimensions": [{"variableId": 1}]}
    configs = [
        valid_config
        | {
            "version": 1,
            "hasMapTab": False,
            "originUrl": "",
            "keywords": [],
            "type": "bar",
            "other": 1,
        },
        valid_config
        | {
            "version": "1",
            "hasMapTab": 1,
            "originUrl": None,
            "keywords": ["a", None],
            "type": "Bar",
        },
        {"dimensions": [{"variableId": 1}, None]},
        {"dimensions": []},
        [valid_config],
    ]
    folder = tables(
        charts=[
            {"chart_id": key, "config": json.dumps(config)}
            for key, config in enumerate(configs)
        ]
    )
    type_violations = [
        (1, rule) for rule in ("hasMapTab", "keywords", "originUrl", "type", "version")
    ]
    expected = [*type_violations, (2, "variableId"), (3, "dimensions"), (4, "config")]
    assert collect_tuples(chart_jobs.validate_chart_configs(spark, folder)) == expected


def nested(depth: int) -> str:
    block = '{"type": "text", "spans": [{"text": "a forest", "url": "/deep"}]}'
    return (
        '{"body": ['
        + '{"type": "section", "blocks": [' * depth
        + block
        + "]}" * depth
        + "]}"
    )


def test_deep_and_large_documents_are_valid_and_searchable(spark, tables):
    large = json.dumps(
        {"body": [{"type": "image", "src": "x" * 21_000_000}, {"text": "forest"}]}
    )
    contents = {
        "deep": nested(600),
        "deeper": nested(20_000),
        "large": large,
        "cut": nested(20_000)[:-1],
    }
    rows = [
        {"gdoc_id": key, "published": True, "content_json": text}
        for key, text in contents.items()
    ]
    folder = tables(posts_gdocs=rows)
    valid_ids = [("deep",), ("deeper",), ("large",)]
    assert collect_tuples(search_pages_by_word(spark, folder), "gdoc_id") == valid_ids
    assert (
        collect_tuples(post_jobs.document_links(spark, folder), "gdoc_id") == valid_ids
    )
    assert (
        collect_tuples(
            post_jobs.blocks_to_markdown(spark, folder).where(
                "markdown LIKE '%forest%'"
            ),
            "gdoc_id",
        )
        == valid_ids
    )
    assert collect_tuples(validate_snapshot(spark, folder), "problem", "subject") == [
        ("invalid_json", "cut")
    ]


def test_deep_json_is_flattened_and_formatted_but_variant_parsing_raises(spark, tables):
    assert len(evaluate(spark, documents.leaves, [nested(600)])[0]) == 603
    formatted = format_json(
        spark, tables(sources=[{"source_id": 1, "description": nested(600)}])
    ).first()
    assert formatted.is_valid and "".join(formatted.pretty.split()) == "".join(
        nested(600).split()
    )
    assert evaluate(
        spark, lambda text: variants.parse(text).isNull(), [nested(600)[:-1]]
    ) == [True]
    with pytest.raises(SparkRuntimeException, match="too deep or too large"):
        evaluate(spark, variants.parse, [nested(600)])


@given(
    st.lists(
        st.sampled_from([*'[]{},: 1"', '"a"', '"a":', "null", "[1]", '{"b":2}']),
        max_size=9,
    ).map("".join)
)
def test_iterative_parser_matches_stdlib_parser(text):
    # An escaped surrogate pair forces the iterative parser, regardless of nesting depth.
    wrapped = f'["\\ud83c\\udf32", {text}]'
    actual = json_walk.map_documents(json.dumps, pa.array([wrapped]), pa.string())[
        0
    ].as_py()
    assert parse_json(actual) == parse_json(wrapped)


def test_markdown_preserves_nested_text_and_renders_one_line_per_item(spark):
    body = [
        {
            "type": "text",
            "text": "own",
            "spans": [{"text": "a", "spans": [{"text": "nested"}]}, {"text": "!"}],
        },
        {
            "type": "list",
            "items": [
                {"text": "one", "note": {"text": "more"}, "items": [{"text": "two"}]}
            ],
        },
        {"type": "heading", "level": 8, "text": "Low"},
    ]
    actual = evaluate(spark, documents.blocks_markdown, [json.dumps({"body": body})])
    assert actual == ["own a nested!\n\n- one more\n- two\n\n######## Low"]


def test_pattern_without_capture_group_returns_full_match(spark):
    patterns = {
        "[0-9]+": "1",
        r"a\(1": "a(1",
        "[(]1": "(1",
        "(?:a).": "a(",
        "a.(1)": "1",
        "(?<n>a).": "a",
        None: None,
    }
    assert call_helper(spark, "pattern_capture('a(1', value)", list(patterns)) == list(
        patterns.values()
    )


def test_long_key_does_not_affect_json_validity(spark):
    valid = json.dumps({"k" * 60_000: 1, "text": 'a "forest"'})
    malformed = [
        valid[:-1],
        valid.replace("kk", "\\x", 1),
        valid.replace("kk", "\t", 1),
        valid.replace('\\"', '"', 1),
    ]
    assert evaluate(spark, variants.is_valid, [valid, *malformed]) == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(spark, documents.prose, [valid]) == ['a "forest"']


def test_heading_preserves_level_or_raises_on_overflow():
    def render_heading(level: float) -> str:
        return json_walk.markdown(
            {"body": [{"type": "heading", "level": level, "text": "Oak"}]}
        )

    assert render_heading(20_000.0) == "#" * 20_000 + " Oak"
    with pytest.raises(OverflowError, match="too large to write"):
        render_heading(1e30)


def test_chart_jobs_handle_config_exceeding_variant_limits(spark, tables):
    deep_json = '[1,{"]":' * 700 + "0" + "}]" * 700
    long_key = "k" * 60_000
    config = f'{{"dimensions": [{{"x": {deep_json}, "variableId": 3}}, {deep_json}], "{long_key}" : 1, "originUrl": "/gone"}} '
    folder = tables(charts=[{"chart_id": 1, "config": config}])
    config_df = chart_jobs.chart_config_columns(spark, folder)
    assert collect_tuples(
        config_df, "origin_url", "first_variable_id", "n_dimensions"
    ) == [("/gone", 3, 2)]
    keys = collect_tuples(
        chart_jobs.config_key_drift(spark, folder), "config_key", "json_type"
    )
    assert keys == [
        ("dimensions", "array"),
        (long_key, "number"),
        ("originUrl", "string"),
    ]
    with pytest.raises(SparkRuntimeException, match="too deep or too large"):
        evaluate(spark, variants.parse_fields, ["9" * 5000])


def test_worker_does_not_buffer_results_for_entire_batch(spark):
    def render_with_memory_usage(document):
        return f"{pa.total_allocated_bytes()} {json_walk.markdown(document)}"

    content = json.dumps({"body": [{"type": "heading", "text": "forest " * 1000}]})
    df = spark.range(2000, numPartitions=1).selectExpr(
        f"'{content}' || repeat(' ', int(id % 2)) AS content"
    )
    result_df = df.select(
        documents._apply_json_udf(
            "content", render_with_memory_usage, pa.string()
        ).alias("result")
    )
    allocated_bytes = [
        size
        for (size,) in result_df.selectExpr(
            "bigint(substring_index(result, ' ', 1))"
        ).collect()
    ]
    assert (
        len(allocated_bytes) == 2000
        and max(allocated_bytes) - min(allocated_bytes) < 2000 * len(content) / 4
    )


def test_leaves_stay_aligned_with_documents_across_batches(spark, tables):
    sizes = [
        3,
        json_walk.MAX_BATCH_BYTES,
        0,
        *[json_walk.MAX_BATCH_BYTES // 3] * 4,
        2 * json_walk.MAX_BATCH_BYTES,
        1,
    ]
    contents = [
        content for size in sizes for content in (json.dumps(["x" * size]), None, "{")
    ]
    folder = tables(
        posts_gdocs=[
            {"gdoc_id": str(key), "content_json": text}
            for key, text in enumerate(contents)
        ]
    )
    actual = {
        int(row.gdoc_id): len(row.text_value)
        for row in post_jobs.json_leaves(spark, folder).collect()
    }
    assert actual == {3 * i: size for i, size in enumerate(sizes)}
    assert list(
        map(
            len,
            json_walk.split_batches([pa.array(contents), pa.array([], pa.string())]),
        )
    ) == [4, 12, 6, 5]
