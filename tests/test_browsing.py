"""Tests for filtering, sorting, pagination, facets and user-supplied SQL."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import desc

from pressmark.catalog import ALL_TABLES, DERIVED, VIEWS
from pressmark.errors import DisallowedStatementError
from pressmark.operators import facets, filters, ordering
from pressmark.operators.filters import Filter
from pressmark.plans.audiences import Audience
from pressmark.plans.browsing import jobs
from pressmark.session import settings
from pressmark.sources.tables import Database
from tests.support import assert_matches_sql, read_rows, collect_tuples


@pytest.mark.parametrize(
    ("test", "value", "expected"),
    [
        ("exact", "É_1", ["é_1"]),
        ("prefix", "é_", ["é_1"]),
        ("contains", "%", ["5%"]),
        ("like", "é_1", ["é_1", "éx1"]),
        ("not_in", ["5%", "\t"], ["é_1", "éx1"]),
        ("ne", "5%", ["\t", "é_1", "éx1"]),
        ("not_present", None, ["\t"]),
        ("null", None, [None]),
    ],
)
def test_filters(spark, test, value, expected):
    df = spark.createDataFrame(
        [("é_1",), ("éx1",), ("5%",), ("\t",), (None,)], "`a.b` string"
    )
    assert [
        name
        for (name,) in collect_tuples(
            filters.apply_filters(df, [Filter("a.b", test, value)])
        )
    ] == expected


def test_regex_columns_distinguishes_empty_and_unmatched_groups(spark, tables):
    names = [
        "Group: É - Age: 1-2 ()",
        "Group: É - Age: 1-2\nGroup: B - Age: 3-4 ()",
        "Group: 1",
        None,
    ]
    folder = tables(
        variables=[
            {"variable_id": key, "variable_name": name}
            for key, name in enumerate(names)
        ]
    )
    captured = collect_tuples(
        jobs.regex_columns(spark, folder), "variable_id", "group_name", "name_unit"
    )
    assert captured == [(0, "É", ""), (1, "É", None), (2, None, None), (3, None, None)]


def test_unknown_column_or_filter_operator_raises(spark):
    for invalid_filter in (Filter("other", "eq", 1), Filter("id", "near", 1)):
        with pytest.raises(ValueError):
            filters.apply_filters(spark.range(1), [invalid_filter])
    with pytest.raises(ValueError):
        filters.project(spark.range(1), drop=["other"])


@pytest.mark.parametrize(("size", "truncated"), [(4, False), (5, False), (6, True)])
def test_result_is_truncated_only_above_row_cap(spark, size, truncated):
    capped_df = ordering.cap_rows(spark.range(size).orderBy(desc("id")), 5)
    assert collect_tuples(capped_df) == [
        (index + 1, size - 1 - index, truncated) for index in range(min(size, 5))
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id % 10 = 0, 'few', 'many') AS part", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = collect_tuples(
            ordering.number_rows(df, [desc("id")], ["part"]), "part", "position", "id"
        )
    few = range(2990, -1, -10)
    many = [n for n in range(2999, -1, -1) if n % 10]
    assert numbered == [
        (part, *pair)
        for part, ids in (("few", few), ("many", many))
        for pair in enumerate(ids, 1)
    ]


def test_keyset_pagination_returns_each_row_once_with_ties_and_nulls(spark):
    rng = random.Random(2)
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    data = [(rng.choice(timestamps), key) for key in rng.sample(range(100), 23)]
    df = spark.createDataFrame(data, "at timestamp_ntz, key long")
    seen = []
    cursor = None
    has_more = True
    while has_more:
        page = sorted(ordering.page_after(df, "at", "key", cursor, 4).collect())
        seen += [(row.at, row.key) for row in page]
        cursor = ordering.Cursor(*seen[-1])
        has_more = page[-1].has_more
    assert seen == sorted(
        data, key=lambda row: (row[0] or datetime.min, row[1]), reverse=True
    )


def test_table_page_includes_labels_and_links(spark, tables):
    folder = tables(
        charts=[
            {"chart_id": key, "slug": f"c{key}", "user_id": key}
            for key in (9, 10, 11, 12)
        ],
        users=[{"user_id": 10, "full_name": "Editor"}],
    )
    page_df = jobs.table_page(spark, folder, "charts", [("chart_id", "lt", 12)], cap=2)
    assert collect_tuples(
        page_df,
        "position",
        "chart_id",
        "user_label",
        "slug_url",
        "n_matching",
        "truncated",
    ) == [
        (1, 11, None, "https://example.org/grapher/c11", 3, True),
        (2, 10, "Editor", "https://example.org/grapher/c10", 3, True),
    ]


def test_suggested_facets_consider_all_rows(spark):
    is_tail_row = "id >= 4000"
    df = spark.range(4040, numPartitions=1).selectExpr(
        f"IF({is_tail_row}, id, 0) AS many_late",
        f"IF({is_tail_row}, id % 2, NULL) AS few_late",
        "id % 30 AS most",
        "id % 31 AS over",
        "1 AS one",
    )
    assert collect_tuples(
        facets.suggested_facets({"t": df}), "column_name", "n_distinct"
    ) == [("few_late", 2), ("most", 30)]
    assert collect_tuples(facets.suggested_facets({"t": spark.range(99)})) == []


def test_plot_series_share_time_bins(spark, tables):
    points = [(1, 1, 1.0), (1, 2, 2.0), (1, 9, 4.0), (2, 6, 8.0), (2, 20, None)]
    values = [
        {"variable_id": key, "loaded_at": datetime(2024, 1, day), "obs_value": y}
        for key, day, y in points
    ]
    plot_df = jobs.plot_points(
        spark,
        tables(data_values=values),
        x="loaded_at",
        series="variable_id",
        aggregate="sum",
        bins=2,
    )
    assert collect_tuples(plot_df, "series", "bin", "n", "y") == [
        ("1", 0, 2, 3.0),
        ("1", 1, 1, 4.0),
        ("2", 1, 1, 8.0),
    ]


def test_approx_frequent_values_are_within_error_bounds(spark, medium):
    views = read_rows(medium, "pageviews")
    estimates = {
        row[:2]: row for row in jobs.approx_frequent_values(spark, medium).collect()
    }
    for column in ("page_path", "referrer", "visitor_id"):
        counts = Counter(
            str(view[column]) for view in views if view[column] is not None
        )
        n_non_null = counts.total()
        for value, count in counts.items():
            if row := estimates.pop((column, value), None):
                assert (
                    count >= 0.005 * n_non_null
                    and abs(row.n - count) <= 0.0025 * n_non_null
                    and row.n_filled == n_non_null
                )
            else:
                assert count < 0.01 * n_non_null
    assert not estimates


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO tags VALUES (1, 'x')",
        "WITH t AS (SELECT 1, 'x') INSERT INTO tags SELECT * FROM t",
        "FROM tags INSERT OVERWRITE TABLE tags SELECT *",
        "DROP VIEW tags",
        "SELECT 1; DROP VIEW tags",
        "EXECUTE IMMEDIATE 'DROP VIEW tags'",
        "BEGIN DROP VIEW tags; END",
        "SET spark.sql.ansi.enabled = false",
        "SELECT TRANSFORM(tag_id) USING 'cat' FROM tags",
        "SELECT (SELECT java_method('java.util.UUID', 'randomUUID'))",
        "SELECT IDENTIFIER('try_' || 'reflect')('java.util.UUID', 'randomUUID')",
    ],
)
def test_rejects_statements_with_possible_side_effects(spark, tables, statement):
    audience = Audience(Database(spark, tables()))
    with pytest.raises(DisallowedStatementError):
        audience.query(statement)
    assert audience.query("TABLE tags").count() == 0


def test_bound_parameters_prevent_sql_injection(spark, tables):
    # Synthetic SQL injection payload.
    name = "x' OR '1' = '1'; DROP VIEW tags --"
    folder = tables(
        tags=[{"tag_id": 1, "tag_name": name}, {"tag_id": 2, "tag_name": "insert"}]
    )
    result_df = jobs.run_sql(
        spark,
        folder,
        "SELECT tag_id, '{drop}' FROM tags WHERE tag_name = :name;",
        {"name": name},
    )
    assert collect_tuples(result_df) == [(1, 1, "{drop}", False)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT post_id, gdoc_id FROM posts FULL JOIN posts_gdocs USING (slug)",
        "SELECT dataset_id, count(*) AS n FROM datasets d JOIN charts c ON c.created_at > d.created_at GROUP BY ALL",
        "SELECT tag_id FROM tags t WHERE NOT EXISTS (SELECT 1 FROM tag_links l WHERE l.tag_id = t.tag_id)",
        "SELECT unit, count(DISTINCT dataset_id) AS n FROM variables GROUP BY unit HAVING count(*) > 3",
        "SELECT chart_id, lag(chart_id) OVER (PARTITION BY user_id ORDER BY chart_id) AS previous FROM charts",
        """WITH RECURSIVE walk(slug, hops) AS (
               SELECT to_slug, 1 FROM slug_redirects
               UNION ALL SELECT to_slug, hops + 1 FROM walk JOIN slug_redirects USING (slug) WHERE hops < 3)
           SELECT * FROM walk""",
    ],
)
def test_run_sql_supports_complex_queries(spark, tiny, statement):
    assert_matches_sql(
        jobs.run_sql(spark, tiny, statement).drop("position", "truncated"),
        tiny,
        statement,
    )


@pytest.mark.parametrize("name", [*DERIVED, *VIEWS])
def test_derived_tables_and_views_resolve_by_name_with_declared_schema(
    spark, tiny, name
):
    result_df = jobs.run_sql(spark, tiny, f"SELECT * FROM {name.upper()}", cap=2)
    assert result_df.dtypes[1:-1] == list(ALL_TABLES[name].columns.items())
    assert result_df.count() == 2


def test_query_joins_attached_database_with_post_markdown(spark, tables):
    editorial = tables(
        posts=[{"post_id": 1, "slug": "a", "content_html": "<b>oak</b>"}]
    )
    analytics = tables(pageviews=[{"view_id": 7, "page_path": "/a/"}])
    statement = "SELECT view_id, markdown FROM posts JOIN logs.pageviews ON path_slug(page_path) = slug"
    assert collect_tuples(
        jobs.run_sql(spark, editorial, statement, attach={"logs": analytics})
    ) == [(1, 7, "**oak**", False)]


def test_row_cap_preserves_query_order(spark, tiny):
    capped_df = jobs.run_sql(
        spark, tiny, "SELECT tag_name FROM tags ORDER BY tag_id DESC", cap=3
    )
    expected_tags = sorted(read_rows(tiny, "tags"), key=lambda tag: -tag["tag_id"])[:3]
    assert collect_tuples(capped_df) == [
        (position, tag["tag_name"], True)
        for position, tag in enumerate(expected_tags, 1)
    ]


def test_attach_does_not_modify_catalog_or_string_literals(spark, tables):
    editorial = tables()
    analytics = tables(pageviews=[{"view_id": 7}])
    statement = (
        "SELECT pageviews.view_id, 'logs.pageviews' AS origin FROM `Logs` . pageviews"
    )
    result_df = jobs.linked_sql_results(
        spark, editorial, statement, attach={"logs": analytics}
    )
    assert collect_tuples(result_df) == [(7, "logs.pageviews")]
    assert [database.name for database in spark.catalog.listDatabases()] == ["default"]


def test_results_with_duplicate_column_names_can_be_saved(spark, tiny, tmp_path):
    jobs.run_sql(spark, tiny, "SELECT *, url FROM post_links", cap=2).write.parquet(
        str(tmp_path / "saved")
    )
    columns = ["position_2", "post_id", "position", "kind", "url", "url_2", "truncated"]
    assert spark.read.parquet(str(tmp_path / "saved")).columns == columns


def test_slug_urls_match_kind_and_unified_posts_link_to_sources(spark, tables):
    folder = tables(
        posts=[{"post_id": 1, "slug": "old", "title": "Legacy", "published": True}],
        posts_gdocs=[
            {"gdoc_id": "d", "slug": "new", "title": "Document", "published": True}
        ],
        slug_redirects=[
            {"redirect_id": key, "kind": kind, "slug": "s"}
            for key, kind in enumerate(["chart", "post"])
        ],
    )
    site_url = "https://example.org"
    preview_url = "https://admin.example.org/admin/gdocs/d/preview"
    redirects_df = jobs.table_page(spark, folder, "slug_redirects")
    assert collect_tuples(redirects_df, "slug_url") == [
        (f"{site_url}/grapher/s",),
        (f"{site_url}/s",),
    ]
    pages_df = jobs.page_through_table(spark, folder, "posts_unified_with_content")
    assert collect_tuples(
        pages_df,
        "slug_url",
        "wordpress_label",
        "wordpress_url",
        "gdoc_label",
        "gdoc_url",
    ) == [
        (f"{site_url}/new", None, None, "Document", preview_url),
        (f"{site_url}/old", "Legacy", f"{site_url}/old", None, None),
    ]


@pytest.mark.parametrize("sort", ["chart_id", "-chart_id"])
def test_last_row_as_cursor_returns_next_page(spark, tables, sort):
    rng = random.Random(3)
    links = [
        {"tag_id": rng.choice([1, 2, 9]), "chart_id": rng.choice([None, 5, 6])}
        for _ in range(18)
    ]
    options = {
        "table": "tag_links",
        "where": [("tag_id", "in", [1, 2])],
        "sort": [sort],
        "size": 3,
    }
    folder = tables(tag_links=links)
    all_rows = collect_tuples(jobs.page_through_table(spark, folder, **options))
    cursor = {}
    assert [row[3] or 0 for row in all_rows] == sorted(
        (link["chart_id"] or 0 for link in links if link["tag_id"] < 9),
        reverse=sort.startswith("-"),
    )
    for offset in range(0, len(all_rows) + 3, 3):
        page = sorted(
            jobs.page_through_table(spark, folder, cursor=cursor, **options).collect()
        )
        assert list(map(tuple, page)) == all_rows[offset : offset + 3]
        cursor = page and page[-1].asDict()


def test_lookup_rows_fetches_by_key(spark, tables):
    folder = tables(tags=[{"tag_id": key, "tag_name": str(key)} for key in range(3)])
    assert collect_tuples(jobs.lookup_rows(spark, folder, "tags", [2, 2, 7])) == [
        (2, "2")
    ]
