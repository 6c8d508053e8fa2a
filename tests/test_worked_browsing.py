"""Test the browsing jobs on small synthetic tables against manually calculated results."""

from datetime import datetime

import pytest

from pressmark.cli import discover_all_jobs
from tests.support import collect_tuples, write_folder
from tests.test_worked_examples import rows

START = datetime(2022, 1, 1)
END = datetime(2024, 1, 1)
JULY = datetime(2024, 7, 1)
LONG_TITLE = "Share of land that is covered by forest"
INPUT_TABLES = {
    "variables": rows(
        "variable_id variable_name created_at dataset_id",
        (2, "Death RATE (%)", START, 5),
        (9, "Birth rate - Group: Éa", END, None),
        (10, "FOREST_rate (km²)", JULY, 5),
        (11, "Forest Area", None, 5),
    ),
    "datasets": rows("dataset_id dataset_name", (5, "Trees")),
    "posts": rows(
        "post_id legacy_kind slug",
        (1, "entry", "oak"),
        (2, "about", " "),
        (3, None, None),
    ),
    "posts_gdocs": rows(
        "gdoc_id slug title published",
        ("a", "s", "T", True),
        ("b", "s", "\t", True),
        ("c", "s", "T", None),
    ),
    "charts": rows(
        "chart_id title updated_at config",
        (
            1,
            " Oak\xa0\n Trees ",
            END,
            '{"subtitle": "From 1990 to 2020", "originUrl": "example.org/oak/?a=1"}',
        ),
        (
            2,
            LONG_TITLE,
            END,
            '{"subtitle": "No year", "originUrl": "https://other.test/oak"}',
        ),
        (3, " ", None, '{"subtitle": 1990}'),
    ),
    "pageviews": rows(
        "view_id device page_path referrer visitor_id viewed_at",
        (1, "mobile", "/grapher/a", "https://other.test/", 1, START),
        (2, "mobile", "/grapher/a", None, 1, START),
        (3, "tablet", "/grapher/a", "https://example.org/a", 1, JULY),
        (4, None, None, None, None, JULY),
        (5, None, None, None, None, END),
    ),
}
# Maps each job name to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    "browse_table": (
        "position variable_id dataset_label n_matching",
        [(1, 9, None, 2), (2, 2, "Trees", 2)],
    ),
    "filter_date": ("variable_id", [(2,)]),
    "filter_name": (
        "mode variable_id",
        [("contains", 2), ("exact", 11), ("prefix", 10), ("suffix", 10)],
    ),
    "filter_regex": ("variable_id", [(9,), (10,)]),
    "filter_rows": ("view_id", [(1,), (4,)]),
    "linkable_documents": ("gdoc_id", [("a",)]),
    "recently_edited_charts": ("position chart_id", [(1, 2), (2, 1)]),
    "register_sql_helpers": (
        "chart_id has_number first_number origin_slug",
        [(1, True, "1990", "oak"), (2, False, None, None), (3, None, None, None)],
    ),
    "retrofit_post_type": (
        "post_id post_type",
        [(1, "linear-topic-page"), (2, "about-page"), (3, "article")],
    ),
    "tidy_titles": (
        "chart_id n_chars first_word short_title",
        [
            (1, 9, "Oak", "Oak Trees"),
            (2, 39, "Share", "Share of land that is cover..."),
            (3, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = write_folder(tmp_path_factory.mktemp("browsed"), INPUT_TABLES)
    return lambda name: discover_all_jobs()[name](spark, input_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(run, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert collect_tuples(run(name), *columns.split()) == expected


def test_default_order_sorts_ids_numerically(run):
    ordered_df = run("default_order").where("table_name = 'variables'")
    assert collect_tuples(ordered_df, "position", "row_id") == [
        (1, "11"),
        (2, "10"),
        (3, "9"),
        (4, "2"),
    ]


def test_entity_urls_skips_null_and_blank_values(run):
    urls_df = run("entity_urls").where("table_name IN ('posts', 'datasets')")
    assert collect_tuples(urls_df, "url") == [
        ("https://admin.example.org/admin/datasets/5",),
        ("https://example.org/oak",),
    ]
