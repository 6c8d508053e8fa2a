"""Tests for building, publishing, opening and validating snapshots, including interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pressmark.catalog import DERIVED, EDITORIAL
from pressmark.errors import IntegrityError, NoCompleteVersionError, SchemaMismatchError
from pressmark.operators import publishing
from pressmark.plans.browsing.jobs import table_page
from pressmark.plans.ingestion.jobs import latest_table, obsolete_versions
from pressmark.plans.links.jobs import post_link_graph
from pressmark.plans.plain_sql import plain_sql
from pressmark.plans.posts.jobs import posts_unified_with_content
from pressmark.plans.snapshots import jobs
from pressmark.sources.tables import write_tables
from pressmark.sources.versions import Versions
from tests.support import (
    assert_matches_sql,
    physical_plan,
    read_rows,
    collect_tuples,
    write_rows,
)


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def patch_complete_to_fail(monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Versions, "complete", raise_interrupt)


@pytest.fixture(scope="module")
def snapshot(spark, tiny, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("snap shots"))
    jobs.build_snapshot(spark, tiny, root)
    return Versions(spark, root).latest().folder


def test_versions_sort_numerically_and_incomplete_versions_are_skipped(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    write_tables(spark, {"t": spark.range(11)}, versions.begin(11).folder)
    with pytest.raises(NoCompleteVersionError):
        latest_table(spark, str(tmp_path), "t")
    for number in (10, 9):
        with versions.writing(number) as version:
            write_tables(spark, {"t": spark.range(number, number + 1)}, version.folder)
    assert collect_tuples(latest_table(spark, str(tmp_path), "t")) == [(10, 10)]
    assert collect_tuples(obsolete_versions(spark, str(tmp_path), keep=1)) == [
        (f"file:{tmp_path}/version=9",)
    ]
    assert collect_tuples(obsolete_versions(spark, str(tmp_path), keep=2)) == []


def test_interrupted_build_is_not_visible_and_retry_is_idempotent(
    spark, tables, tmp_path, monkeypatch
):
    root = str(tmp_path)
    jobs.build_snapshot(spark, tables(tags=[{"tag_id": 1}]), root, 1)
    v1_mtimes = get_file_mtimes(root)
    v2_dir = tables(tags=[{"tag_id": 1}, {"tag_id": 2}])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch_complete_to_fail(patch)
        jobs.build_snapshot(spark, v2_dir, root, 2)
    assert collect_tuples(latest_table(spark, root, "tags"), "version", "tag_id") == [
        (1, 1)
    ]

    counts = collect_tuples(jobs.build_snapshot(spark, v2_dir, root, 2))
    assert collect_tuples(latest_table(spark, root, "tags"), "version", "tag_id") == [
        (2, 1),
        (2, 2),
    ]
    v2_mtimes = get_file_mtimes(root)
    assert v1_mtimes.items() <= v2_mtimes.items()
    assert (
        collect_tuples(jobs.build_snapshot(spark, v2_dir, root, 2)) == counts
        and get_file_mtimes(root) == v2_mtimes
    )


@pytest.mark.parametrize("keys", [(1, 1), (None,)])
def test_build_fails_on_null_or_duplicate_primary_key(spark, tables, tmp_path, keys):
    with pytest.raises(IntegrityError, match="charts"):
        jobs.build_snapshot(
            spark, tables(charts=[{"chart_id": key} for key in keys]), str(tmp_path)
        )
    assert not list(Versions(spark, str(tmp_path)).newest_first())


def test_jobs_reuse_materialized_snapshot_tables(spark, tiny, snapshot):
    graph_df = post_link_graph(spark, snapshot)
    posts_df = posts_unified_with_content(spark, snapshot)
    assert "content_html" not in physical_plan(graph_df) + physical_plan(posts_df)
    assert_matches_sql(graph_df, tiny, plain_sql("post_link_graph"))
    assert collect_tuples(posts_df) == collect_tuples(
        posts_unified_with_content(spark, tiny)
    )
    assert_matches_sql(
        jobs.validate_snapshot(spark, snapshot), tiny, plain_sql("validate_snapshot")
    )
    assert table_page(spark, snapshot, "post_links", cap=3).count() == 3


def test_public_snapshot_excludes_private_data(spark, snapshot, tmp_path, monkeypatch):
    root = str(tmp_path)
    summary = collect_tuples(jobs.publish_public_snapshot(spark, snapshot, root))
    assert {path.stem for path in tmp_path.glob("*/*/*.parquet")} == {
        *EDITORIAL,
        *DERIVED,
    }
    assert "markdown" in latest_table(spark, root, "posts").columns
    source_ids, public_ids = (
        {*collect_tuples(latest_table(spark, root, name), "post_id")}
        for name in ("post_links", "posts")
    )
    assert source_ids and source_ids <= public_ids
    assert latest_table(spark, root, "users").columns == [
        "version",
        "user_id",
        "full_name",
    ]
    assert collect_tuples(
        latest_table(spark, root, "posts").select("version", "published").distinct()
    ) == [(1, True)]

    with monkeypatch.context() as patch, pytest.raises(IntegrityError) as exc_info:
        patch.setattr(publishing, "public_tables", lambda tables, _: tables)
        jobs.publish_public_snapshot(spark, snapshot, root)
    assert "users.email" in str(exc_info.value) and "rows of posts" in str(
        exc_info.value
    )
    assert [path.parent.name for path in tmp_path.glob("*/*")] == ["version=1"]
    assert (
        collect_tuples(jobs.publish_public_snapshot(spark, snapshot, root)) == summary
    )


def test_catalog_lists_every_column(spark, tiny):
    expected = []
    for name, spec in EDITORIAL.items():
        rows = read_rows(tiny, name)
        for ordinal, (column, sql_type) in enumerate(spec.columns.items(), 1):
            is_label = column in (
                "title",
                "variable_name",
                "dataset_name",
                "source_name",
                "tag_name",
                "full_name",
            )
            counts = len(rows), sum(row[column] is None for row in rows)
            expected.append(
                (
                    name,
                    column,
                    ordinal,
                    sql_type,
                    *counts,
                    is_label,
                    ordinal == 1 and name != "tag_links",
                )
            )
    assert collect_tuples(
        jobs.open_snapshot_catalogue(spark, tiny).drop("description")
    ) == sorted(expected)


def test_opened_tables_are_read_only_and_stale_annotations_are_logged(
    spark, tables, caplog
):
    catalog = {
        "tags": replace(EDITORIAL["tags"], label="caption"),
        "badges": replace(EDITORIAL["tags"], name="badges"),
    }
    assert (
        collect_tuples(
            jobs.open_snapshot_catalogue(spark, tables(), catalog=catalog),
            "n_rows",
            "n_null",
        )
        == [(0, 0)] * 2
    )
    assert "tags.caption" in caplog.text and "badges" in caplog.text
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO tags VALUES (1, 'x')")


def test_validation_rejects_schema_mismatch(spark, tables):
    folder = tables()
    write_rows(Path(folder, "tags.parquet"), "users", [])
    with pytest.raises(SchemaMismatchError, match="tag_name"):
        jobs.validate_snapshot(spark, folder)
