"""Jobs that ingest tables from versioned storage, SQLite files and JDBC sources."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pressmark.catalog import ALL_TABLES
from pressmark.errors import NoCompleteVersionError
from pressmark.sources import drift, sqlite, upstream
from pressmark.sources.files import Folder
from pressmark.sources.position_index import PositionIndex
from pressmark.sources.running_table import obsolete_folders
from pressmark.sources.sqlite_snapshot import SqliteSnapshot
from pressmark.sources.tables import Database, read_latest, table_path
from pressmark.sources.versions import Versions

SQLITE_SUFFIXES = (".db", ".sqlite", ".sqlite3")


def _sqlite_files(spark: SparkSession, folder: str) -> list[str]:
    source = Folder(spark, folder)
    return [
        f"{source.uri}/{name}"
        for name in source.names()
        if name.endswith(SQLITE_SUFFIXES)
    ]


def latest_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from the latest complete version under a root, ignoring in-progress uploads."""
    return read_latest(spark, folder, table)


def table_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Union a table across all complete versions under a root, conformed to the current schema."""
    versions = (
        version
        for version in Versions(spark, folder).newest_first()
        if table in Database(spark, version.folder)
    )
    paths = {
        str(version.number): table_path(version.folder, table) for version in versions
    }
    if not paths:
        raise NoCompleteVersionError(
            f"no complete version under {folder} has the table {table}"
        )
    return drift.read_with_drift_report(spark, paths, ALL_TABLES[table])[0]


def obsolete_versions(spark: SparkSession, folder: str, keep: int) -> DataFrame:
    """List the folders of a versioned root, running table or index that its latest ``keep`` versions do not need.

    Nothing is deleted. Retain enough versions to cover the longest-running reader.
    """
    versions = Versions(spark, folder)
    obsolete_paths = versions.folders_below(
        versions.oldest_of_latest(keep)
    ) + obsolete_folders(spark, folder, keep)
    obsolete_paths += PositionIndex(spark, folder).obsolete_segments(keep)
    return spark.createDataFrame([(path,) for path in obsolete_paths], "folder string")


def import_sqlite_table(
    spark: SparkSession,
    folder: str,
    table: str,
    output: str | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Import a table from all SQLite files in a folder using its declared types; invalid values become null.

    Files on remote storage are first copied to ``staging``, which must be mounted on every executor.
    """
    return sqlite.import_sqlite(
        spark, _sqlite_files(spark, folder), ALL_TABLES[table], output, staging=staging
    ).rows


def query_sqlite(
    spark: SparkSession,
    folder: str,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Run a read-only query over the tables of all SQLite files in a folder, without importing them.

    Range predicates on a table's integer key are pushed down. See ``import_sqlite_table`` for ``staging``.
    """
    return SqliteSnapshot(spark, _sqlite_files(spark, folder), staging=staging).sql(
        statement, parameters
    )


def copy_upstream_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    output: str,
    ranges: int = 4,
    options_file: str | None = None,
) -> DataFrame:
    """Copy a table from a JDBC source, reading ``ranges`` range partitions of an integer key in parallel.

    ``options_file`` holds additional JDBC options as a JSON object, which keeps passwords off the command line.
    """
    options = (
        json.loads(Path(options_file).read_text(encoding="utf-8"))
        if options_file
        else {}
    )
    return upstream.copy_table(
        spark, upstream.Connection(url, options), table, key, ranges, output
    )
