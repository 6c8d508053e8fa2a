"""Tests for SQLite imports, JDBC ingestion, schema drift and exports. Malformed values are synthetic."""

import csv
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest

from pressmark.catalog import EDITORIAL
from pressmark.errors import IntegrityError
from pressmark.plans.ingestion import jobs
from pressmark.plans.snapshots.jobs import export_rows
from pressmark.sources import drift, exports, sqlite
from pressmark.sources.tables import store
from tests.support import sort_rows, collect_tuples

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '""',
    '"',
    "a,b",
    "\\",
    'x\\"y',
    " pad\t",
    "a\r\nb\nc\rd",
    "\n",
    "#x",
    "null",
    "é🌲\ufeff",
    "z" * 300_000,
]
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123_456)


def write_sqlite(path: Path, rows: list[tuple]) -> str:
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute(
            """CREATE TABLE datasets (dataset_id INTEGER PRIMARY KEY, dataset_name TEXT, source_id, created_at TEXT,
                                      user_id INTEGER, namespace_name TEXT, extra TEXT)"""
        )
        conn.executemany(
            "INSERT INTO datasets VALUES (?, ?, ?, ?, NULL, NULL, 'x')", rows
        )
    return str(path)


def test_sqlite_import_handles_sparse_keys_range_partitions_and_type_mismatches(
    spark, tmp_path
):
    dirty_rows = [
        (-(2**63), "", "n/a", DST_GAP_TIMESTAMP.isoformat()),
        (0, " é\n", 7.0, "yesterday"),
        (1, None, 7.5, None),
        (2**63 - 1, b"\xff", "8", None),
    ]
    clean_rows = [(key**3, str(key), key, None) for key in range(2, 12)]
    files = [
        write_sqlite(tmp_path / name, rows)
        for name, rows in (
            ("a b?.db", dirty_rows),
            ("b.db", clean_rows),
            ("empty.db", []),
        )
    ]
    original_bytes = [Path(path).read_bytes() for path in files]

    result = sqlite.import_sqlite(spark, files, EDITORIAL["datasets"], rows_per_task=3)
    coerced_rows = [
        (-(2**63), "", None, DST_GAP_TIMESTAMP),
        (0, " é\n", 7, None),
        (1, None, None, None),
        (2**63 - 1, None, 8, None),
    ]
    assert collect_tuples(
        result.rows, "dataset_id", "dataset_name", "source_id", "created_at"
    ) == sort_rows(coerced_rows + clean_rows)
    assert {name: n for name, n in result.misfits.items() if n} == {
        "dataset_name": 1,
        "source_id": 2,
        "created_at": 1,
    }
    assert collect_tuples(
        jobs.import_sqlite_table(spark, str(tmp_path), "datasets")
    ) == collect_tuples(result.rows)
    assert [Path(path).read_bytes() for path in files] == original_bytes


def test_sqlite_import_reads_from_remote_storage(spark, tmp_path):
    """Use Hadoop ViewFs to simulate an object store."""
    for key in (1, 2):
        with closing(
            sqlite3.connect(
                write_sqlite(tmp_path / f"{key}.db", [(key, "é", "n/a", None)])
            )
        ) as conn:
            conn.execute("PRAGMA journal_mode = WAL")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./dumps", tmp_path.as_uri()
    )
    imported_df = jobs.import_sqlite_table(spark, "viewfs://store/dumps", "datasets")
    assert collect_tuples(imported_df, "dataset_id", "dataset_name", "source_id") == [
        (1, "é", None),
        (2, "é", None),
    ]


@pytest.fixture(scope="module")
def upstream_items(spark):
    """Create an in-process Derby database whose IDs are densely clustered between two extreme outliers."""
    keys = [-(2**63), *range(1000, 1400), 2**63 - 1, None]
    rows = [
        (
            key,
            EDGE_CASE_STRINGS[index] if index < len(EDGE_CASE_STRINGS) else "x",
            DST_GAP_TIMESTAMP,
        )
        for index, key in enumerate(keys)
    ]
    url = "jdbc:derby:memory:items;create=true"
    spark.createDataFrame(rows, "ID long, NOTE string, SEEN timestamp_ntz").write.jdbc(
        url, "items"
    )
    spark.createDataFrame([], "ID long").write.jdbc(url, "nothing")
    return url, rows


@pytest.mark.parametrize("ranges", [1, 4, 7])
def test_jdbc_copy_is_independent_of_partition_count(
    spark, upstream_items, tmp_path, ranges
):
    url, rows = upstream_items
    assert collect_tuples(
        jobs.copy_upstream_table(spark, url, "items", "ID", str(tmp_path), ranges)
    ) == sort_rows(rows)
    assert (
        collect_tuples(
            jobs.copy_upstream_table(spark, url, "nothing", "ID", str(tmp_path), ranges)
        )
        == []
    )


def test_table_history_unions_versions_with_schema_drift(spark, tmp_path):
    old_df = spark.createDataFrame(
        [("1", "x"), ("none", "y")], "tag_id string, code string"
    )
    new_df = spark.createDataFrame(
        [("b", 2.0), ("c", 2.5)], "tag_name string, tag_id double"
    )
    for df in (old_df, new_df):
        store(df, "tags", str(tmp_path))
    history_df = jobs.table_history(spark, f"{tmp_path}/tags", "tags")
    assert collect_tuples(history_df) == [
        ("1", None, None),
        ("1", 1, None),
        ("2", None, "c"),
        ("2", 2, "b"),
    ]
    assert drift.find_drift(old_df, EDITORIAL["tags"]) == drift.Drift(
        ("tag_name",), ("code",), {"tag_id": "string"}
    )
    assert not drift.find_drift(history_df.drop("snapshot"), EDITORIAL["tags"])


@pytest.mark.parametrize(
    "columns",
    [("slug", "post_id", "published_at", "content_html"), ("slug", "content_html")],
)
def test_exports_round_trip(spark, tables, columns):
    posts = [
        {
            "post_id": key,
            "slug": text,
            "published_at": DST_GAP_TIMESTAMP if key % 2 else None,
            "content_html": text,
        }
        for key, text in enumerate([*EDGE_CASE_STRINGS, "a\x00b", "\x00"])
    ]
    expected = [
        (file_format, *map(post.get, columns))
        for file_format in ("csv", "json")
        for post in posts
    ]
    assert collect_tuples(
        export_rows(spark, tables(posts=posts), "posts", columns)
    ) == sort_rows(expected)


def test_rejects_export_that_would_drop_rows(spark, tables):
    with pytest.raises(ValueError, match="blank line"):
        export_rows(spark, tables(posts=[{"post_id": 1}]), "posts", ["slug"], ["csv"])


def test_sqlite_import_rejects_uncheckpointed_wal(spark, tmp_path):
    with closing(
        sqlite3.connect(write_sqlite(tmp_path / "open.db", [(1, "a", 1, None)]))
    ) as conn:
        conn.executescript(
            "PRAGMA journal_mode = WAL; INSERT INTO datasets (dataset_id) VALUES (2)"
        )
        with pytest.raises(IntegrityError, match="open.db-wal"):
            jobs.import_sqlite_table(spark, str(tmp_path), "datasets")
    assert collect_tuples(
        jobs.import_sqlite_table(spark, str(tmp_path), "datasets"), "dataset_id"
    ) == [(1,), (2,)]


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(IntegrityError):
        exports.write_export(spark.range(1), "json", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_export_overwrites_previous_export_with_standard_csv(spark, tmp_path):
    folder = tmp_path / "csv"
    exports.write_export(
        spark.createDataFrame([(1, "old")], "id int, note string"), "csv", str(folder)
    )
    df = spark.createDataFrame(
        [(2, 'say "hi",\r\n\\')], "id int, note string"
    ).coalesce(1)
    exports.write_export(df, "csv", str(folder))
    assert collect_tuples(
        exports.read_export(spark, "csv", str(folder), df.schema)
    ) == collect_tuples(df)
    (path,) = folder.rglob("*.csv")
    assert path.parent == folder
    with path.open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["id", "note"], ["2", 'say "hi",\r\n\\']]
