"""Tests for jobs that process changes between snapshots of the editorial tables. All rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pressmark.catalog import ALL_TABLES, EDITORIAL
from pressmark.errors import IntegrityError
from pressmark.operators import publishing
from pressmark.plans import derived
from pressmark.plans.browsing.jobs import page_through_table
from pressmark.plans.links.jobs import links_to_lost_addresses
from pressmark.plans.live.jobs import stream_article_revisions
from pressmark.plans.snapshots import jobs
from pressmark.plans.traffic.jobs import lost_addresses
from pressmark.sources.public_root import PublicRoot
from pressmark.sources.tables import Database
from pressmark.sources.updates import later_state
from pressmark.sources.versions import Versions
from tests.support import sort_rows, read_rows, collect_tuples, write_folder


def post(key, slug, published=True, **more) -> dict:
    return {"post_id": key, "slug": slug, "published": published, **more}


def make_revision(revision_id, row, deleted=False) -> dict:
    return {"revision_id": revision_id, "deleted": deleted, **row}


def make_dump(**tables) -> list[dict]:
    entries = (
        {"table_name": name, **row} for name, rows in tables.items() for row in rows
    )
    return [{"entry_id": entry_id, **entry} for entry_id, entry in enumerate(entries)]


def read_all_stored_data(root: Path) -> str:
    """Return all stored column names and values as text. Every non-empty, non-checksum file must be Parquet."""
    files = [
        path
        for path in root.rglob("*")
        if path.is_file() and path.suffix != ".crc" and path.stat().st_size
    ]
    return " ".join(str(pq.ParquetFile(path).read().to_pydict()) for path in files)


@pytest.fixture(scope="module")
def later(tiny, tmp_path_factory) -> str:
    """Build the expected snapshot by applying updates to the sample tables row by row, and return its folder."""
    entries = read_rows(tiny, "records_later") + read_rows(tiny, "lookups_later")
    tables = {}
    for name, spec in EDITORIAL.items():
        if name in derived.ARTICLE_TABLES:
            revisions = sorted(
                read_rows(tiny, f"{name}_revisions"), key=lambda row: row["revision_id"]
            )
            rows = read_rows(tiny, name) + revisions
        else:
            rows = sorted(
                (row for row in entries if row["table_name"] == name),
                key=lambda row: row["entry_id"],
            )
        latest_by_key = {
            row[spec.key] if spec.key else index: row for index, row in enumerate(rows)
        }
        active_rows = (row for row in latest_by_key.values() if not row.get("deleted"))
        tables[name] = [
            {column: row[column] for column in spec.columns} for row in active_rows
        ]
    return write_folder(tmp_path_factory.mktemp("later"), tables)


def test_later_state_matches_sequential_updates(spark, tiny, later):
    state = later_state(Database(spark, tiny))
    for name in EDITORIAL:
        assert collect_tuples(state[name]) == sort_rows(
            tuple(row.values()) for row in read_rows(later, name)
        )


def test_diff_snapshots_reports_exact_changes(spark, tables):
    long_text = "x" * 100
    folder = tables(
        posts=[
            post(1, "a", content_html=long_text),
            post(2, "b"),
            post(3, None),
            post(4, "d"),
        ],
        posts_revisions=[
            *[
                make_revision(1, post(1, "A", content_html=long_text + " ")),
                make_revision(3, post(2, "b")),
                make_revision(2, post(2, "z")),
            ],
            *[make_revision(4, post(3, ""))] * 2,
            *[
                make_revision(5, {"post_id": 4}, True),
                make_revision(6, post(5, "e")),
                make_revision(7, post(6, "f"), True),
            ],
        ],
        tag_links=[{"tag_id": 1, "chart_id": 2}, {"tag_id": 1, "post_id": 2}],
        records_later=make_dump(
            tag_links=[{"tag_id": 1, "chart_id": 2}] * 2 + [{"chart_id": 3}],
            slug_redirects=[{"redirect_id": 1, "slug": "no kind"}],
            Charts=[{"chart_id": 1}],
        ),
        tags=[{"tag_id": 1, "tag_name": "same"}],
        lookups_later=make_dump(
            tags=[
                {"tag_id": 1, "tag_name": "overtaken"},
                {"tag_id": 1, "tag_name": "same"},
            ]
        ),
    )
    assert collect_tuples(jobs.diff_snapshots(spark, folder)) == [
        ("posts", "1", "changed", "slug,content_html"),
        ("posts", "3", "changed", "slug"),
        ("posts", "4", "removed", None),
        ("posts", "5", "added", None),
        ("tag_links", "1,,,2", "removed", None),
    ]


def test_swapping_snapshots_swaps_added_and_removed(spark, tiny, later):
    inverse_change = {"added": "removed", "removed": "added", "changed": "changed"}
    swapped = [
        (*row[:2], inverse_change[row[2]], row[3])
        for row in collect_tuples(jobs.diff_snapshots(spark, later, tiny))
    ]
    assert swapped and swapped == collect_tuples(jobs.diff_snapshots(spark, tiny))


def test_address_is_lost_only_if_it_no_longer_resolves(spark, tables):
    def make_redirect(redirect_id, slug, to_slug):
        return {
            "redirect_id": redirect_id,
            "kind": "post",
            "slug": slug,
            "to_slug": to_slug,
        }

    links_html = '<a href="/ancient"><a href="/redirected"><a href="/grapher/renamed"><iframe src="/grapher/renamed">'
    updated_posts = [
        post(1, "z"),
        post(2, "y"),
        post(3, "new"),
        post(4, "x", False, content_html=links_html),
    ]
    updated_posts.append(post(5, "w", content_html=links_html))
    folder = tables(
        posts=[
            *map(post, range(1, 5), ["renamed", "renamed", "redirected", "hidden"]),
            post(5, "draft", False),
        ],
        posts_revisions=[
            make_revision(revision_id, row)
            for revision_id, row in enumerate(updated_posts)
        ],
        charts=[{"chart_id": 1, "slug": "renamed"}],
        slug_redirects=[make_redirect(1, "ancient", "hidden")],
        records_later=make_dump(
            charts=[{"chart_id": 1, "slug": "c"}],
            slug_redirects=[
                make_redirect(1, "ancient", "hidden"),
                make_redirect(2, "redirected", "new"),
            ],
        ),
        pageviews=[
            {"view_id": key, "page_path": path}
            for key, path in [
                (1, "/renamed/"),
                (1, "/renamed/"),
                (2, "/renamed?x"),
                (3, "/grapher/renamed"),
            ]
        ],
    )
    assert collect_tuples(lost_addresses(spark, folder)) == [
        ("chart", "renamed", False, "c", 1),
        ("post", "ancient", True, None, 0),
        ("post", "hidden", False, None, 0),
        ("post", "renamed", False, "y", 2),
    ]
    assert collect_tuples(links_to_lost_addresses(spark, folder)) == [
        ("w", "chart", "renamed", 2, "c"),
        ("w", "post", "ancient", 1, None),
    ]


def test_streamed_revisions_match_batch_rebuild(spark, tiny, later, tmp_path):
    articles = collect_tuples(stream_article_revisions(spark, tiny, str(tmp_path)))
    batch_tables = derived.snapshot_tables(Database(spark, later))
    snapshot_folder = Versions(spark, f"{tmp_path}/snapshots").latest().folder
    assert collect_tuples(
        page_through_table(spark.newSession(), snapshot_folder)
    ) == collect_tuples(page_through_table(spark, later))
    for name in ("posts", "posts_gdocs", "post_links", "post_charts", "posts_unified"):
        assert collect_tuples(spark.table(name)) == collect_tuples(batch_tables[name])
    assert [row[:2] for row in articles if row[5]] == collect_tuples(
        batch_tables["posts_unified"], "wordpress_id", "gdoc_id"
    )
    for column_index, name in ((6, "post_links"), (7, "post_charts")):
        counts = collect_tuples(batch_tables[name].groupBy("post_id").count())
        assert [
            (row[0], row[column_index]) for row in articles if row[column_index]
        ] == counts


def test_public_root_contains_no_private_data(spark, tables, tmp_path, monkeypatch):
    render_html = '<a href="/{0}">{0}</a><iframe src="/grapher/{0}">'.format
    folder = tables(
        posts=[
            post(key, slug, slug != "secret-draft", content_html=render_html(slug))
            for key, slug in enumerate(["open", "secret-later", "secret-draft"])
        ],
        posts_revisions=[make_revision(1, post(1, "secret-later", False))],
        users=[{"user_id": 1, "email": "secret@example.test"}],
        lookups_later=make_dump(users=[{"user_id": 1, "email": "secret@example.test"}]),
        data_values=[{"variable_id": 1, "obs_value": 2.0}],
    )
    root = tmp_path / "public"
    catalogue = collect_tuples(jobs.release_public_database(spark, folder, str(root)))
    assert ("posts_unified_with_content", "markdown", 1, 1) in catalogue and (
        "post_links",
        "url",
        1,
        1,
    ) in catalogue
    assert len({name for name, *_ in catalogue} & ALL_TABLES.keys()) == 16
    assert collect_tuples(
        spark.sql("SELECT markdown FROM posts_unified_with_content")
    ) == [("[open](/open)",)]
    released_data = read_all_stored_data(root)
    assert "open" in released_data and not any(
        word in released_data for word in ("secret", "email", "obs_value")
    )

    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(publishing, "public_tables", lambda tables, _: tables)
        jobs.release_snapshot(spark, folder, str(root))
    assert read_all_stored_data(root) == released_data
    current_catalogue_df = jobs.open_snapshot_catalogue(
        spark, PublicRoot(spark, str(root)).current().folder
    )
    assert collect_tuples(
        current_catalogue_df, "table_name", "column_name", "n_rows"
    ) == [row[:3] for row in catalogue]


def test_release_preserves_null_and_duplicate_keys(spark, tables):
    image_content = {"content_html": "<img src=x>"}
    folder = tables(
        posts=[
            *[post(1, "twice", **image_content)] * 2,
            post(2, None),
            post(None, "keyless"),
            post(3, "unsure", None),
        ],
        posts_gdocs=[{"gdoc_id": "d", "published": True}],
        posts_revisions=[make_revision(1, post(4, "new", **image_content))] * 2,
        records_later=make_dump(
            charts=[
                {"chart_id": 1},
                {"chart_id": 2, "config": '{"originUrl": "/unsure"}'},
            ],
            tag_links=[{"tag_id": 1, "post_id": key} for key in (1, 1, 3, 4, None)],
        ),
    )
    counts = {
        row[:2]: row[2:]
        for row in collect_tuples(jobs.release_public_database(spark, folder))
    }
    assert counts["posts", "post_id"] == (5, 4) and counts["posts", "markdown"] == (
        5,
        3,
    )
    assert (
        counts["posts_unified", "slug"]
        == counts["posts_unified_with_content", "slug"]
        == (6, 4)
    )
    assert counts["post_links", "url"] == (3, 3) and counts[
        "post_charts", "post_id"
    ] == (0, 0)
    assert counts["tag_links", "post_id"] == (4, 3) and counts[
        "charts_broken_origin_url", "chart_id"
    ] == (1, 1)
