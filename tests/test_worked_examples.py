"""Test jobs on synthetic data against manually calculated results, covering ties, nulls, duplicates and boundaries."""

import json
import math
from datetime import date, datetime

import pytest

from pressmark.cli import discover_all_jobs
from tests.support import assert_same_rows, collect_tuples, write_folder

OLD = datetime(2023, 12, 31, 23, 59)
NEW = datetime(2024, 1, 1)
SUNDAY = datetime(2024, 6, 30, 23, 59)
MONDAY = datetime(2024, 7, 1)
LATER_MONDAY = datetime(2024, 7, 15)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def config(*variable_ids, **settings) -> str:
    return json.dumps(
        {"dimensions": [{"variableId": variable_id} for variable_id in variable_ids]}
        | settings
    )


def html(*urls: str, charts: str = "") -> str:
    iframes = (f'<iframe src="/grapher/{slug}"></iframe>' for slug in charts.split())
    return "".join([*(f'<a href="{url}">link</a>' for url in urls), *iframes])


OBSERVATIONS = rows(
    "variable_id entity_id obs_year obs_value loaded_at",
    *[
        (1, 1, 2000, 9.0, OLD),
        (1, 1, 2000, 4.0, NEW),
        (1, 1, 2000, 3.0, NEW),
    ],  # updated with conflicting values
    *[(1, 1, 2004, 10.0, OLD), (1, 1, 2004, 10.0, NEW)],  # reloaded unchanged
    (1, 1, 2005, 1.0, NEW),
    *[
        (1, 1, 2006, 21.0, OLD),
        (1, 1, 2006, math.nan, NEW),
    ],  # retracted by a NaN in the latest load
    *[
        (1, 2, 2000, 4.0, OLD),
        (1, 3, 2000, 2.0, OLD),
        (1, 4, 2000, 1.0, OLD),
        (1, 5, 2000, 1.0, OLD),
    ],
    *[
        (2, 1, 2009, 7.0, OLD),
        (2, None, -1995, 7.0, OLD),
        (3, None, -2000, math.inf, NEW),
    ],
)
DOCUMENT = {
    "body": [
        {"type": "chart", "url": "/grapher/sun"},
        {"url": "/b"},
        {"url": "http://other.test:80/x"},
    ]
}
INPUT_TABLES = {
    "data_values": OBSERVATIONS,
    "users": rows("user_id full_name", (1, "Ada"), (2, None)),
    "sources": rows(
        "source_id source_name description",
        (1, "Office", '{"additionalInfo": ""}'),
        (2, "Lab", "{"),
    ),
    "datasets": rows(
        "dataset_id dataset_name namespace_name source_id",
        *[(1, "Own", "inhouse", 1), (2, "Bought", "Inhouse", 2), (3, None, None, 9)],
    ),
    "variables": rows(
        "variable_id variable_name dataset_id created_at",
        *[
            (1, "one", 1, OLD),
            (2, "two", 2, NEW),
            (3, "three", 1, NEW),
            (4, "four", 9, None),
        ],
    ),
    "charts": rows(
        "chart_id slug title published user_id created_at updated_at config",
        (
            1,
            "sun",
            "Older",
            True,
            1,
            OLD,
            None,
            config(2, 1, 1, keywords=["a", "a", "B", 3]),
        ),
        (2, "sun", "Newer", True, 2, OLD, NEW, config(1, 2, keywords=["a", ""])),
        (
            3,
            "rain",
            None,
            False,
            9,
            datetime(2023, 9, 3),
            datetime(2023, 8, 31),
            config("3", 1, keywords="a"),
        ),
        (4, None, "Broken", True, None, None, None, "{"),
    ),
    "slug_redirects": rows(
        "redirect_id kind slug chart_id to_slug",
        (1, "chart", "old", 3, None),
        (2, "chart", "old", 2, None),
        (
            3,
            "chart",
            "old",
            9,
            None,
        ),  # latest redirect, but its target chart does not exist
        (4, "chart", "rain", 4, None),  # a slug that is still in use
        (5, "post", "moved", None, "b"),
    ),
    "posts": rows(
        "post_id slug published updated_at content_html",
        (
            1,
            "a",
            True,
            OLD,
            html(
                "/moved",
                "/moved/",
                "/grapher/old",
                "https://WWW.Other.test/x",
                charts="old rain",
            ),
        ),
        (
            2,
            "b",
            True,
            None,
            html(
                "/c",
                "/a",
                "/grapher/moved",
                *["//other.test?y"] * 2,
                charts="sun old Sun",
            ),
        ),
        (3, "c", None, OLD, html("/nowhere", charts="rain")),
        (4, None, False, None, None),
    ),
    "posts_gdocs": rows(
        "gdoc_id slug published updated_at content_json",
        ("x", "a", True, NEW, json.dumps(DOCUMENT)),
        ("y", "b", False, None, None),
        ("z", "", True, None, None),
    ),
    "tags": rows("tag_id tag_name", (1, "air"), (2, "air"), (3, "Zinc"), (4, None)),
    "tag_links": rows(
        "tag_id chart_id dataset_id post_id",
        *[(1, 1, None, None), (1, 1, None, None), (2, 1, None, None), (3, 1, 1, None)],
        *[
            (4, 2, None, None),
            (9, 2, None, None),
            (1, None, None, 3),
            (1, None, None, 9),
        ],
    ),
    "pageviews": rows(
        "view_id viewed_at page_path visitor_id referrer device",
        *[(1, SUNDAY, "/grapher/sun?tab=map", 7, None, "mobile")] * 2,
        *[(2, MONDAY, "/grapher/old/", 7, "", "mobile")] * 2,
        (3, None, "/grapher/rain", None, None, "tablet"),
        (4, LATER_MONDAY, "/b#top", 8, "https://example.org/a", None),
    ),
}

EXPECTED_RESULTS = {
    "rank_entities": [
        *[
            (1, 2000, 1, 1, 4.0, 1, 1, 1, 5),
            (1, 2000, 2, 2, 4.0, 1, 1, 1, 5),
            (1, 2000, 3, 3, 2.0, 3, 2, 2, 5),
        ],
        *[
            (1, 2004, 1, 1, 10.0, 1, 1, 1, 1),
            (1, 2005, 1, 1, 1.0, 1, 1, 1, 1),
            (2, 2009, 1, 1, 7.0, 1, 1, 1, 1),
        ],
    ],
    "year_over_year_change": [
        (1, 1, 2000, 4.0, None, 2004, None, 0.0),
        (1, 1, 2004, 10.0, 2000, 2005, 6.0, 6.0),
        (1, 1, 2005, 1.0, 2004, None, -9.0, -3.0),
        *(
            (1, entity_id, 2000, value, None, None, None, 0.0)
            for entity_id, value in enumerate([4.0, 2.0, 1.0, 1.0], 2)
        ),
        (2, 1, 2009, 7.0, None, None, None, 0.0),
    ],
    "moving_averages": [
        *[
            (1, 1, 2000, 1, 4.0, 4.0, 4.0),
            (1, 1, 2004, 2, 7.0, 7.0, 10.0),
            (1, 1, 2005, 2, 5.5, 5.0, 10.0),
        ],
        *(
            (1, entity_id, 2000, 1, value, value, value)
            for entity_id, value in [(2, 4.0), (3, 2.0), (4, 1.0), (5, 1.0)]
        ),
        (2, 1, 2009, 1, 7.0, 7.0, 7.0),
    ],
    "diff_data_versions": [(1, 1, 1, 1, 5)],
    "value_histograms": [
        *[
            (1, 0, 3, 1.0, 1.0),
            (1, 1, 1, 2.0, 2.0),
            (1, 2, 1, 3.0, 3.0),
            (1, 3, 2, 4.0, 4.0),
            (1, 8, 1, 9.0, 9.0),
        ],
        *[(1, 9, 2, 10.0, 10.0), (1, 19, 1, 21.0, 21.0), (2, 0, 2, 7.0, 7.0)],
    ],
    "entity_coverage": [
        (None, -2000, 2, 2, 1, 0.5, OLD, NEW),
        (1, 2000, 9, 2, 8, 8 / 9, OLD, NEW),
    ],
    "resolve_chart_slugs": [
        *[(1, 0, "old", 2, "sun", "redirect"), (1, 1, "rain", 3, "rain", "direct")],
        (3, 0, "rain", 3, "rain", "direct"),
        *[
            (2, 0, "sun", 2, "sun", "direct"),
            (2, 1, "old", 2, "sun", "redirect"),
            (2, 2, "Sun", None, None, "missing"),
        ],
    ],
    "broken_internal_links": [
        *[(1, "moved", "post", 2, True), (1, "grapher/old", "chart", 1, True)],
        *[(2, "c", "post", 1, False), (2, "grapher/moved", "chart", 1, False)],
    ],
    "external_link_hosts": [("other.test", 4, 3, 2, 1)],
    "chart_placements": [(2, "a", 1, 0), (2, "b", 2, 1)],
    "migration_losses": [("a", 3, "rain")],
    "chart_traffic": [(1, 0, 0, 0), (2, 2, 1, 1), (3, 1, 0, 0), (4, 0, 0, 0)],
    "redirect_rules": [("/grapher/old", "/grapher/sun", 1), ("/moved", "/b", 1)],
    "redirect_usage": [("grapher/old", 1, MONDAY), ("moved", 0, None)],
    "link_clicks": [("a", "b", 1, 1), ("b", "a", 1, 0)],
    "chart_series": [
        (week, series, n_views)
        for series, counts in {"mobile": (1, 1, 0, 0), "unknown": (0, 0, 0, 1)}.items()
        for week, n_views in zip(
            [date(2024, 6, 24), date(2024, 7, 1), date(2024, 7, 8), date(2024, 7, 15)],
            counts,
        )
    ],
    "expand_labels": [
        *[
            ("charts", "user_id", "1", 1, True, "Ada"),
            ("charts", "user_id", "2", 2, True, None),
        ],
        *[
            ("charts", "user_id", "3", 9, False, None),
            ("charts", "user_id", "4", None, False, None),
        ],
        *(
            (table, "user_id", row_id, None, False, None)
            for table, row_ids in {
                "posts": "1234",
                "posts_gdocs": "xyz",
                "datasets": "123",
            }.items()
            for row_id in row_ids
        ),
        *[
            ("datasets", "source_id", "1", 1, True, "Office"),
            ("datasets", "source_id", "2", 2, True, "Lab"),
        ],
        *[
            ("datasets", "source_id", "3", 9, False, None),
            ("variables", "dataset_id", "1", 1, True, "Own"),
        ],
        *[
            ("variables", "dataset_id", "2", 2, True, "Bought"),
            ("variables", "dataset_id", "3", 1, True, "Own"),
        ],
        *[
            ("variables", "dataset_id", "4", 9, False, None),
            ("slug_redirects", "chart_id", "1", 3, True, None),
        ],
        *[
            ("slug_redirects", "chart_id", "2", 2, True, "Newer"),
            ("slug_redirects", "chart_id", "3", 9, False, None),
        ],
        ("slug_redirects", "chart_id", "4", 4, True, "Broken"),
        ("slug_redirects", "chart_id", "5", None, False, None),
    ],
    "preview_parent": [
        (1, "chart", "old", 3, None, True, "rain", None, False),
        (2, "chart", "old", 2, None, True, "sun", "Newer", True),
        (3, "chart", "old", 9, None, False, None, None, None),
        (4, "chart", "rain", 4, None, True, None, "Broken", True),
        (5, "post", "moved", None, "b", False, None, None, None),
    ],
    "variables_with_provenance": [
        (1, "one", 1, "Own", "inhouse", "individual", 1, "Office", ""),
        (2, "two", 2, "Bought", "Inhouse", "bulk", 2, "Lab", None),
        (3, "three", 1, "Own", "inhouse", "individual", 1, "Office", ""),
        (4, "four", 9, None, None, None, None, None, None),
    ],
    "items_with_tags": [
        *[
            ("chart", 1, 1, "Older", "air"),
            ("chart", 1, 2, "Older", "air"),
            ("chart", 1, 3, "Older", "Zinc"),
        ],
        *[
            ("chart", 2, 4, "Newer", None),
            ("dataset", 1, 3, "Own", "Zinc"),
            ("post", 3, 1, None, "air"),
        ],
    ],
    "tag_lists": [(1, 2, "Zinc|air"), (2, 0, None), (3, 0, None), (4, 0, None)],
    "tag_cooccurrence": [
        (1, 2, 1, 1 / 3),
        (1, 3, 1, 1 / 4),
        (2, 3, 1, 1 / 2),
        (4, 9, 1, 1.0),
    ],
    "reference_counts": [
        (1, 0, 0, 0, 3),
        (2, 3, 2, 1, 2),
        (3, 2, 2, 1, 0),
        (4, 0, 0, 1, 0),
    ],
    "dataset_impact": [(1, 2, 1, 3, 2), (2, 1, 1, 2, 2), (3, 0, 0, 0, 0)],
    "unused_variables": [(3, "three", 1, 1)],
    "facet_columns": [
        ("device", "mobile", 2, 1, False),
        *[
            ("page_path", "/grapher/old/", 2, 1, False),
            ("page_path", "/b#top", 1, 2, False),
        ],
        *[
            ("referrer", "", 2, 1, False),
            ("referrer", "https://example.org/a", 1, 2, False),
        ],
    ],
    "facet_dates": [
        *[
            ("day", "2024-01-01", 2, 1),
            ("month", "2024-01", 2, 1),
            ("year", "2024", 2, 1),
        ],
        *[
            ("day", "2023-12-31", 1, 2),
            ("month", "2023-12", 1, 2),
            ("year", "2023", 1, 2),
        ],
    ],
    "facet_array": [("a", 2, 1), ("", 1, 2), ("B", 1, 3)],
    "migration_status": [
        *[("", 0, 1, "document_only", None), ("a", 1, 1, "migrated", NEW)],
        *[("b", 1, 1, "in_progress", None), ("c", 1, 0, "legacy_only", OLD)],
    ],
    "slug_set_operations": [
        *(
            ("union_all", slug, n_rows)
            for slug, n_rows in {None: 1, "": 1, "a": 2, "b": 2, "c": 1}.items()
        ),
        *(("union", slug, 1) for slug in (None, "", "a", "b", "c")),
        *[
            ("intersect", "a", 1),
            ("intersect", "b", 1),
            ("except", None, 1),
            ("except", "c", 1),
        ],
    ],
    "chart_dimensions": [
        *[
            (1, 0, None, 2, True),
            (1, 1, None, 1, True),
            (1, 2, None, 1, True),
            (2, 0, None, 1, True),
        ],
        *[(2, 1, None, 2, True), (3, 0, None, None, False), (3, 1, None, 1, True)],
    ],
    "config_key_drift": [
        (2023, "dimensions", "array", 3, 1.0),
        (2023, "keywords", "array", 2, 2 / 3),
        (2023, "keywords", "string", 1, 1 / 3),
    ],
    "duplicate_charts": [(1, 1, 2, 2), (2, 1, 2, 2)],
    "stale_charts": [(1, OLD, 1, NEW)],
    "chart_ages": [
        (1, date(2023, 12, 31), "2023-12", 7, None, date(2025, 6, 30)),
        (2, date(2023, 12, 31), "2023-12", 7, 1, date(2025, 7, 1)),
        (3, date(2023, 9, 3), "2023-09", 7, -3, date(2025, 2, 28)),
        (4, None, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("examples"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, folder, name):
    assert_same_rows(
        collect_tuples(discover_all_jobs()[name](spark, folder)), EXPECTED_RESULTS[name]
    )
