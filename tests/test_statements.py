"""Tests for access control and helper functions in user-supplied SQL. The attacks and email address are synthetic."""

import json

import pytest

from pressmark.errors import DisallowedStatementError
from pressmark.functions.sql_helpers import register_helpers
from pressmark.plans.audiences import Audience, public_audience
from pressmark.plans.browsing.jobs import run_sql
from pressmark.plans.statements import jobs
from pressmark.session import settings
from pressmark.sources.tables import Database
from tests.support import physical_plan, collect_tuples, write_folder

DEEPLY_NESTED_JSON = '{"a":' * 1200 + "[1, 2]" + "}" * 1200


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rows = {
        "users": [{"user_id": 1, "full_name": "Kim", "email": "kim@example.org"}],
        "posts": [
            {"post_id": 1, "slug": "a", "published": True},
            {"post_id": 2, "slug": "draft"},
        ],
        "pageviews": [{"view_id": 7, "page_path": "/draft"}],
    }
    return write_folder(tmp_path_factory.mktemp("private"), rows)


@pytest.fixture(scope="module")
def public(spark, folder):
    """Yield the public audience while another session exposes private data as a temp view, global view and table."""
    owner_session = spark.newSession()
    db = Database(owner_session, folder)
    db["users"].createTempView("staff")
    db["users"].createGlobalTempView("users")
    owner_session.catalog.createTable(
        "stored_staff", f"{folder}/users.parquet", "parquet"
    )
    audience = public_audience(db.only("posts", "users"))
    assert audience.query("SELECT * FROM posts, users").count() == 1
    yield audience
    owner_session.catalog.dropGlobalTempView("users")
    owner_session.sql("DROP TABLE stored_staff")


@pytest.fixture(scope="module")
def helped(spark):
    session = spark.newSession()
    register_helpers(session)
    return session


@pytest.mark.parametrize(
    "relation",
    ["parquet.`{}/users.parquet`", "staff", "global_temp.users", "stored_staff"],
)
@pytest.mark.parametrize(
    "form",
    [
        "SELECT * FROM {}",
        "SELECT * FROM IDENTIFIER(:name)",
        "SELECT * FROM posts WHERE EXISTS (SELECT 1 FROM (SELECT (SELECT max(email) FROM {}) AS e) WHERE e > slug)",
        "WITH users AS (SELECT * FROM {}) SELECT * FROM users",
        "SELECT * FROM posts, LATERAL (SELECT email FROM {} AS users)",
        "SELECT * FROM stored_staff TIMESTAMP AS OF (SELECT timestamp(max(email)) FROM {})",
    ],
)
def test_rejects_unauthorized_relations_without_running_spark_jobs(
    spark, public, folder, relation, form
):
    name = relation.format(folder)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("refused", "")
    with pytest.raises(DisallowedStatementError):
        public.query(form.format(name), {"name": name})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("refused") == []


def test_audiences_can_query_only_allowed_tables(spark, public, folder):
    db = Database(spark, folder)
    private = Audience(db.only("posts", "users"), {"logs": db.only("pageviews")})
    statements = {
        "emails": "SELECT count(email) AS n FROM users",
        "posts": "SELECT count(*) AS n FROM IDENTIFIER(:table), (VALUES (1)), range(1)",
        "unoffered": "SELECT count(*) AS n FROM logs.users",
        "views": "SELECT view_id AS n FROM posts JOIN logs.pageviews ON page_path = '/' || slug",
    }

    def run_statements(audience: Audience) -> list:
        return [
            n or status
            for _, status, n in collect_tuples(
                audience.answer(statements, {"table": "posts"})
            )
        ]

    assert run_statements(private) == [1, 2, "refused", 7]
    assert run_statements(public) == ["refused", 1, "refused", "refused"]
    restricted_df = jobs.answer_statements(
        spark, folder, {"emails": statements["emails"]}, tables=["posts"]
    )
    assert collect_tuples(restricted_df) == [("emails", "refused")]


def test_run_sql_is_sandboxed_and_inherits_site_config(spark, tables, folder):
    with pytest.raises(DisallowedStatementError):
        run_sql(spark, tables(), f"SELECT email FROM parquet.`{folder}/users.parquet`")
    with settings(spark, {"spark.pressmark.site.host": "trees.test"}):
        result_df = run_sql(
            spark, folder, "SELECT url_slug('trees.test/oak'), '${env:PATH}'"
        )
    assert collect_tuples(result_df) == [(1, "oak", "${env:PATH}", False)]


def test_table_functions_chain_with_paths_and_patterns_from_columns(helped):
    documents = [
        (
            1,
            r'{"b": {"x y": [" 1.5,2 ", {"k": null}, 1.50, true]}, "a": "\"7\""}',
            "$.b['x y']",
            "[0-9.]+",
        ),
        (2, "[[], [{}]]", "$[1]", ""),
        *((3, text, "$", "") for text in (None, "{}", '"7"', "[1", "[1] x")),
        *(
            (4, '{"0": [1], "a": [[1]]}', path, "")
            for path in (None, "$[0]", "$.a.0", "a", "$.b")
        ),
    ]
    helped.createDataFrame(
        documents, "id int, value string, path string, pattern string"
    ).createTempView("notes")
    chained_sql = """SELECT id, m.*, p.* FROM notes, LATERAL json_members(notes.value, path) m
                 LEFT JOIN LATERAL pattern_matches(IF(json_type = 'string', m.value, NULL), pattern) p"""
    assert collect_tuples(helped.sql(chained_sql)) == [
        (1, 0, "0", "string", " 1.5,2 ", 0, "1.5"),
        (1, 0, "0", "string", " 1.5,2 ", 1, "2"),
        (1, 1, "1", "object", '{"k": null}', None, None),
        (1, 2, "2", "number", "1.50", None, None),
        (1, 3, "3", "boolean", "true", None, None),
        (2, 0, "0", "object", "{}", None, None),
    ]
    nested_sql = """SELECT a.position, a.member, b.member FROM notes, LATERAL json_members_outer(value) a,
                LATERAL json_members_outer(a.value) b WHERE id = 1"""
    assert collect_tuples(helped.sql(nested_sql)) == [(0, "b", "x y"), (1, "a", None)]
    regex_sql = "SELECT piece, matched FROM pattern_pieces('a=1; b=2', '; '), LATERAL pattern_matches(piece, '=(.)', 1)"
    assert collect_tuples(helped.sql(regex_sql)) == [("a=1", "1"), ("b=2", "2")]


def test_extracts_numbers_from_source_descriptions_without_shuffle(spark, tables):
    texts = [
        '{"a": "from 1990 to 2.5, 1990", "b": null, "c": "none"}',
        f'["7", {DEEPLY_NESTED_JSON}]',
        "12",
        None,
    ]
    folder = tables(
        sources=[
            {"source_id": key, "description": text} for key, text in enumerate(texts)
        ]
    )
    session = spark.newSession()
    jobs.sql_table_helpers(session, folder)
    result_df = jobs.sql_table_helpers(session, folder)
    assert collect_tuples(result_df) == [
        *((0, "a", "string", *match) for match in enumerate(["1990", "2.5", "1990"])),
        (0, "b", "null", None, None),
        (0, "c", "string", None, None),
        (1, "0", "string", 0, "7"),
        (1, "1", "object", None, None),
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_scalar_functions_handle_json_exceeding_variant_limits(helped):
    deep_json = f'{{"deep": {DEEPLY_NESTED_JSON}, "title": "Oak\\n", "n": [3]}}'
    result_df = helped.sql(
        """SELECT json_string(col, '$.title'), json_integer(col, '$.n[0]'), json_extract(col, '$.deep')
           FROM explode(array(:deep, :wide, :broken))""",
        {
            "deep": deep_json,
            "wide": json.dumps({"k" * 60_000: 1, "title": "Elm", "n": ["3"]}),
            "broken": deep_json[:-1],
        },
    )
    assert collect_tuples(result_df) == [
        (None, None, None),
        ("Elm", None, None),
        ("Oak\n", 3, DEEPLY_NESTED_JSON),
    ]
