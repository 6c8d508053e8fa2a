"""Tests for the streaming jobs with late, duplicate and out-of-order data, and across restarts."""

import math
import os
import re
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pressmark.errors import IntegrityError
from pressmark.plans.live import jobs
from pressmark.plans.plain_sql import plain_sql
from pressmark.session import settings
from pressmark.sources.running_table import Manifest, RunningTable, obsolete_folders
from pressmark.sources.tables import Database
from pressmark.sources.versions import Versions
from pressmark.streaming.values import CurrentValues
from pressmark.streaming.views import DailyPageViews
from tests.support import assert_matches_sql, formatted_plan, collect_tuples, write_rows

BASE_TIME = datetime(2024, 3, 10, 1)


def at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def view(view_id, minutes, path="/a", visitor=1):
    return {
        "view_id": view_id,
        "viewed_at": None if minutes is None else at(minutes),
        "page_path": path,
        "visitor_id": visitor,
    }


def value(entity_id, obs_value, minutes, variable=1):
    return {
        "variable_id": variable,
        "entity_id": entity_id,
        "obs_year": 2000,
        "obs_value": obs_value,
        "loaded_at": at(minutes),
    }


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def land(tmp_path):
    """Add a file to a table and return the landing directory. Each file's mtime is a month before the previous one."""
    file_numbers = count()

    def write_landing_file(table: str, *rows: dict) -> str:
        file_number = next(file_numbers)
        staging_path = (
            tmp_path / "landing" / f"{table}.parquet" / f"_{file_number}.parquet"
        )
        write_rows(staging_path, table, rows)
        mtime = (BASE_TIME - timedelta(days=30 * file_number)).timestamp()
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(staging_path.with_name(f"{file_number}.parquet"))
        return str(tmp_path / "landing")

    return write_landing_file


def test_running_table_applies_batches_idempotently_and_auto_compacts(spark, tmp_path):
    table = RunningTable(
        spark,
        str(tmp_path),
        "id long",
        lambda df: df.select(F.sum("id").alias("id")),
        max_pending=3,
    )
    assert collect_tuples(table.read()) == []
    applied = [
        table.apply(batch_id, spark.range(10, 11)) for batch_id in (0, 0, 1, 2, 1, 2, 3)
    ]
    assert applied == [True, False, True, True, False, False, True]
    assert Versions(spark, f"{tmp_path}/current").latest().number == 2
    assert (
        collect_tuples(table.read())
        == collect_tuples(table.compact())
        == collect_tuples(table.read())
        == [(40,)]
    )
    obsolete = [f"file:{tmp_path}/changes/version={batch_id}" for batch_id in (2, 1, 0)]
    assert obsolete_folders(spark, str(tmp_path), keep=2) == obsolete


@pytest.mark.parametrize("ids", [[], [None, 1, 1]])
def test_unpartitioned_table_is_written_and_counted_in_one_job(spark, tmp_path, ids):
    table = RunningTable(spark, str(tmp_path), "id long", lambda df: df)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        stored_df = table.replace(
            0, spark.createDataFrame([(key,) for key in ids], "id long")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_tuples(stored_df) == [(key,) for key in ids]
    partitions = Manifest.of(
        spark, Versions(spark, f"{tmp_path}/current").latest()
    ).partitions
    assert {name: size for name, (_, size) in partitions.items()} == (
        {"0": len(ids)} if ids else {}
    )
    assert len(sc.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1


@pytest.fixture
def counters(spark, tmp_path) -> RunningTable:
    """Return a table of 1000 counters set to 1, in ten partitions, that auto-compacts every two batches."""

    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = RunningTable(
        spark, str(tmp_path), "id long, n long", merge, ["id"], "id % 10", max_pending=2
    )
    table.replace(0, spark.range(1000).selectExpr("id", "1L AS n"))
    return table


def test_single_key_update_shuffles_only_that_key_and_rewrites_one_partition(
    spark, tmp_path, counters
):
    counters.apply(1, spark.sql("SELECT 13L AS id, 5L AS n"))
    expected = [(key, 6 if key == 13 else 1) for key in range(1000)]
    current_df = counters.read()
    assert sorted(current_df.collect()) == expected
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\S+)\)", formatted_plan(current_df)
    )
    assert max(map(float, shuffle_row_counts)) == 2
    assert collect_tuples(counters.compact()) == expected
    assert [
        path.name for path in tmp_path.glob("current/version=1/*/rows/_part=*")
    ] == ["_part=3"]
    obsolete = obsolete_folders(spark, str(tmp_path), keep=1)
    assert [folder.rpartition("/")[2] for folder in obsolete] == [
        "_part=3",
        "version=1",
    ]


def test_compaction_defers_rewriting_partitions_with_few_changes(
    spark, tmp_path, counters
):
    counters.apply(1, spark.range(10).selectExpr("id", "1L AS n"))
    counters.apply(2, spark.range(7, 1000, 10).selectExpr("id", "1L AS n"))
    counters.apply(3, spark.range(1).selectExpr("id", "1L AS n"))
    assert [
        path.name for path in tmp_path.glob("current/version=[23]/*/rows/_part=*")
    ] == ["_part=7"]
    assert collect_tuples(counters.read()) == [
        (key, 1 + (key < 10) + (key % 10 == 7) + (key == 0)) for key in range(1000)
    ]


@pytest.mark.parametrize(
    "is_stored",
    [False, True],
    ids=["before its rows are stored", "after its rows are stored"],
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, land, output, monkeypatch, is_stored
):
    landing_dir = land(
        "pageviews", view(1, 0), view(1, 0), view(2, 1, "/"), view(3, None)
    )
    first_result = collect_tuples(
        jobs.stream_daily_page_views(spark, landing_dir, output)
    )
    original_complete = Versions.complete

    def fail_on_commit(versions, version):
        if is_stored:
            original_complete(versions, version)
        raise RuntimeError("stopped")

    land("pageviews", view(1, 0), view(4, 2, "/a/?x"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Versions, "complete", fail_on_commit)
        jobs.stream_daily_page_views(spark, landing_dir, output)
    assert not spark.streams.active
    assert (
        is_stored
        or collect_tuples(DailyPageViews(Database(spark, landing_dir), output).result())
        == first_result
    )

    land("pageviews", view(4, 2, "/a/?x"), view(5, -60 * 24 * 366))
    assert collect_tuples(jobs.stream_daily_page_views(spark, landing_dir, output)) == [
        (date(2023, 3, 10), "a", 1),
        (date(2024, 3, 10), None, 1),
        (date(2024, 3, 10), "a", 2),
    ]
    assert collect_tuples(
        DailyPageViews(Database(spark, landing_dir), output).quarantined(), "view_id"
    ) == [(3,)]


def test_single_file_is_processed_exactly_once_across_multiple_batches(
    spark, tiny, output
):
    for _ in range(2):
        assert_matches_sql(
            jobs.stream_variable_statistics(spark, tiny, output),
            tiny,
            plain_sql("stream_variable_statistics"),
        )
        assert [
            version.number
            for version in Versions(spark, f"{output}/table/changes").newest_first()
        ] == [2, 1, 0]


def test_resuming_table_without_checkpoint_raises(spark, tiny, output):
    job = CurrentValues(Database(spark, tiny), output)
    job.table.apply(0, job.table.read())
    with pytest.raises(IntegrityError):
        job.run()


def test_running_job_picks_up_new_files(spark, land, output):
    job = CurrentValues(Database(spark, land("data_values", value(1, 1.0, 0))), output)
    queries = job.start(interval="100 milliseconds")
    try:
        queries[0].processAllAvailable()
        land("data_values", value(1, 2.0, 1))
        queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(job.result(), "obs_value") == [(2.0,)]


def test_late_page_view_merges_two_sessions(spark, land, output):
    landing_dir = land(
        "pageviews",
        view(5, 0),
        view(6, 60),
        view(7, 90.001),
        view(8, 0, visitor=None),
        view(9, None),
    )
    assert jobs.stream_visit_sessions(spark, landing_dir, output).count() == 3
    land(
        "pageviews", view(1, 30), view(4, 0, None), view(6, 60), view(10, 10, visitor=2)
    )
    assert collect_tuples(jobs.stream_visit_sessions(spark, landing_dir, output)) == [
        (1, at(0), at(60), 4, None),
        (1, at(90.001), at(90.001), 1, "/a"),
        (2, at(10), at(10), 1, "/a"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_only_unknown_paths_are_reported_as_dead_pages(
    spark, land, output, tables, broadcast_limit
):
    editorial_dir = tables(
        posts=[
            {"post_id": key, "slug": slug, "published": slug != "draft"}
            for key, slug in enumerate(["a", "draft", "grapher/p"])
        ],
        charts=[{"chart_id": 1, "slug": "c"}],
        slug_redirects=[{"redirect_id": 1, "kind": "chart", "slug": "old"}],
    )
    paths = [
        "/a/",
        "/grapher/c?x",
        "/grapher/old",
        "/",
        None,
        "/old",
        "/draft",
        "/grapher/p",
    ]
    landing_dir = land(
        "pageviews", *(view(key, None, path) for key, path in enumerate(paths))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        jobs.stream_dead_page_hits(
            spark, landing_dir, output, editorial_folder=editorial_dir
        )
    land("pageviews", view(5, None, "/old"), view(20, 3, "/old"))
    assert collect_tuples(
        jobs.stream_dead_page_hits(
            spark, landing_dir, output, editorial_folder=editorial_dir
        )
    ) == [
        ("draft", 1, None, None),
        ("grapher/p", 1, None, None),
        ("old", 2, at(3), at(3)),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_dead_pages_reflect_publication_changes_between_runs(
    spark, land, output, tables, broadcast_limit
):
    def collect_dead_pages(published_slug: str) -> list[tuple]:
        editorial_dir = tables(
            posts=[{"post_id": 1, "slug": published_slug, "published": True}]
        )
        landing_dir = land("pageviews", view(1, None, "/a"), view(2, None, "/b"))
        return collect_tuples(
            jobs.stream_dead_page_hits(
                spark, landing_dir, output, editorial_folder=editorial_dir
            ),
            "slug",
            "n_views",
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert collect_dead_pages("a") == [("b", 1)]
        assert collect_dead_pages("b") == [("a", 1)]


def test_late_revision_does_not_undo_delete_and_slug_change_restores_superseded_post(
    spark, land, output
):
    def make_published_revision(
        revision_id: int, deleted: bool = False, **columns
    ) -> dict:
        return {
            "revision_id": revision_id,
            "deleted": deleted,
            "published": True,
        } | columns

    land(
        "posts",
        {"post_id": 1, "slug": "a", "published": True, "content_html": "<img src=x>"},
        {"post_id": 2},
    )
    land("posts_gdocs", {"gdoc_id": "d", "slug": "a", "published": True})
    land("posts_gdocs_revisions")
    landing_dir = land("posts_revisions", make_published_revision(5, True, post_id=2))
    columns = "wordpress_id", "gdoc_id", "revision_id", "is_live", "n_links", "markdown"
    first_result = collect_tuples(
        jobs.stream_article_revisions(spark, landing_dir, output), *columns
    )
    assert first_result == [
        (None, "d", None, True, None, None),
        (1, None, None, False, 1, "![](x)"),
    ]
    land(
        "posts_revisions",
        make_published_revision(4, post_id=2),
        make_published_revision(6, post_id=1, slug="a", content_html="<b>new</b>"),
    )
    land(
        "posts_gdocs_revisions",
        *[make_published_revision(1, gdoc_id="d", slug="b")] * 2,
    )
    second_result = collect_tuples(
        jobs.stream_article_revisions(spark, landing_dir, output), *columns
    )
    assert second_result == [
        (None, "d", 1, True, None, None),
        (1, None, 6, True, 0, "**new**"),
    ]


def test_merges_articles_with_null_and_duplicate_keys_without_matching_null_slugs(
    spark, tables
):
    def make_published_row(slug, **columns) -> dict:
        return {"slug": slug, "published": True} | columns

    legacy_posts = [
        make_published_row(slug, post_id=key)
        for key, slug in [(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")]
    ]
    gdocs = [
        make_published_row(slug, gdoc_id=key)
        for key, slug in [("d", "a"), ("d", "a"), ("e", None), ("f", "c")]
    ]
    input_dir = tables(
        posts=legacy_posts,
        posts_gdocs=[*gdocs, {"gdoc_id": "g", "slug": "b"}],
        posts_gdocs_revisions=[{"revision_id": 1, "gdoc_id": "f", "deleted": True}] * 2,
    )
    articles_df = jobs.stream_article_revisions(spark, input_dir)
    keys = ("wordpress_id", "gdoc_id")
    expected_live = [(None, None), (None, "d"), (None, "e"), (2, None), (3, None)]
    assert (
        collect_tuples(articles_df.where("is_live"), *keys)
        == collect_tuples(spark.table("posts_unified"), *keys)
        == expected_live
    )
    assert collect_tuples(articles_df.where("NOT is_live"), *keys) == [
        (None, "g"),
        (1, None),
    ]


def test_empty_input_produces_empty_article_tables(spark, tables):
    assert (
        collect_tuples(jobs.stream_article_revisions(spark, tables()))
        == collect_tuples(spark.table("posts_unified"))
        == []
    )


def test_upsert_keeps_latest_load_regardless_of_arrival_order(spark, land, output):
    landing_dir = land(
        "data_values",
        value(1, 5.0, 9),
        value(2, 5.0, 0),
        value(3, None, 0),
        value(None, 1.0, 0),
    )
    jobs.merge_data_values(spark, landing_dir, output)
    land(
        "data_values",
        value(1, 8.0, 0),
        value(2, math.nan, 1),
        value(3, -2.0, 0),
        value(3, math.inf, 0),
    )
    current_df = jobs.merge_data_values(spark, landing_dir, output)
    assert collect_tuples(current_df, "entity_id", "obs_value", "loaded_at") == [
        (1, 5.0, at(9)),
        (2, None, at(1)),
        (3, -2.0, at(0)),
    ]
    quarantined_df = CurrentValues(Database(spark, landing_dir), output).quarantined()
    assert collect_tuples(quarantined_df, "entity_id", "obs_value") == [(None, 1.0)]


def test_statistics_accumulate_across_runs(spark, land, output):
    landing_dir = land(
        "data_values", value(1, 1e9 + 1, 5), value(1, math.nan, 0, variable=2)
    )
    jobs.stream_variable_statistics(spark, landing_dir, output)
    land("data_values", value(1, 1e9 + 2, 0), value(1, 1e9 + 3, 0))
    assert collect_tuples(
        jobs.stream_variable_statistics(spark, landing_dir, output)
    ) == [
        (1, 3, 3, 2000, 2000, 1e9 + 1, 1e9 + 3, 1e9 + 2, 1.0, at(5)),
        (2, 1, 0, 2000, 2000, None, None, None, None, at(0)),
    ]


def test_gdoc_supersedes_post_with_same_slug_regardless_of_arrival_order(
    spark, land, output
):
    def post(**columns):
        return {"published": True} | columns

    land("posts", post(post_id=1, slug="early"), post(post_id=2, slug=None))
    landing_dir = land(
        "posts_gdocs",
        post(gdoc_id="a", slug="late"),
        post(gdoc_id="b", slug="early", published=False),
    )
    assert jobs.stream_posts_unified(spark, landing_dir, output).count() == 3
    land("posts", post(post_id=3, slug="late"))
    land("posts_gdocs", post(gdoc_id="c", slug="early"), post(gdoc_id="d", slug=None))
    unified_df = jobs.stream_posts_unified(spark, landing_dir, output)
    assert collect_tuples(unified_df, "wordpress_id", "gdoc_id") == [
        (None, "a"),
        (None, "c"),
        (None, "d"),
        (2, None),
    ]
