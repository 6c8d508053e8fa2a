"""Import a table from multiple SQLite files in parallel.

Files are read in row ranges, regardless of their size. SQLite cannot open files on HDFS or an object
store, so tasks first copy them block by block to a staging folder mounted on every executor. The source
files are never locked or modified, and no journal is created next to them.
"""

from __future__ import annotations

import logging
import math
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, try_validate_utf8

from pressmark import scratch
from pressmark.catalog import TableSpec
from pressmark.errors import IntegrityError
from pressmark.functions.columns import alias_columns, quoted
from pressmark.session import run_concurrently, pickle_module_by_value
from pressmark.sources.drift import cast_from_text
from pressmark.sources.files import Folder, TemporaryFolder
from pressmark.sources.tables import store

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

ROWS_PER_TASK = 500_000
ROWS_PER_BATCH = 2_000
FIRST_ROW_ID = -(2**63)
# SQLite's maximum page size. A file holds a whole number of pages, and the page size is a power of two.
MAX_PAGE_BYTES = 2**16
# Sidecar files for changes that are missing from the main file or only partially applied to it.
SIDECAR_SUFFIXES = ("-wal", "-journal")


class ImportResult(NamedTuple):
    """The stored table and the number of cast failures per column."""

    rows: DataFrame
    misfits: dict[str, int]


def _connect(uri: str) -> closing[sqlite3.Connection]:
    conn = sqlite3.connect(uri, uri=True)
    conn.text_factory = bytes
    return closing(conn)


def open_file(path: str) -> closing[sqlite3.Connection]:
    """Open a read-only connection that takes no locks and returns text as bytes."""
    return _connect(f"file:{quote(path.removeprefix('file:'))}?mode=ro&immutable=1")


def _range_starts(
    batches: Iterator[pa.RecordBatch], table: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the row ID of every ``size``-th row in each file, so that ID gaps do not skew task sizes."""
    seek_query = (
        f"SELECT rowid FROM {table} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    )
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open_file(path) as conn:
                row = conn.execute(seek_query, (FIRST_ROW_ID, 0)).fetchone()
                while row:
                    yield pa.record_batch({"path": [path], "start": [row[0]]})
                    row = conn.execute(seek_query, (row[0], size)).fetchone()


def _cell_bytes(cell: bytes | int | float | None) -> bytes | None:
    return repr(cell).encode() if isinstance(cell, (int, float)) else cell


def _fetch(cursor: sqlite3.Cursor, names: list[str]) -> Iterator[pa.RecordBatch]:
    while rows := cursor.fetchmany(ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(map(_cell_bytes, cells), pa.binary()) for cells in zip(*rows)],
            names=names,
        )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], select: str, names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_range in batch.to_pylist():
            with open_file(row_range["path"]) as conn:
                yield from _fetch(conn.execute(select, (row_range["start"],)), names)


def _is_mounted(path: str) -> bool:
    return urlparse(path).scheme in ("", "file")


def _write_blocks(blocks: Iterator[tuple[int, bytes]], path: str) -> None:
    """Write each block at its file offset. Tasks write disjoint blocks, and retries are idempotent."""
    with open(path, "r+b") as file:
        for index, block in blocks:
            file.seek(index * len(block))
            file.write(block)


def _stage_remote_file(spark: SparkSession, path: str, staging: str | None) -> str:
    """Copy a remote file to the mounted ``staging`` folder, one task per input split, and return the new path."""
    folder = (
        TemporaryFolder(spark, staging) if staging else scratch.temporary_folder(spark)
    )
    if not _is_mounted(folder.uri):
        raise ValueError(
            f"to import {path}, name a staging folder that every executor mounts"
        )
    staged_path = f"{folder.uri.removeprefix('file:')}/copy.db"
    Path(staged_path).touch()
    block_bytes = math.gcd(Folder(spark, path).size(), MAX_PAGE_BYTES)
    blocks = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.spark.input.FixedLengthBinaryInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.BytesWritable",
        conf={
            "org.apache.spark.input.FixedLengthBinaryInputFormat.recordLength": str(
                block_bytes
            )
        },
    )
    blocks.foreachPartition(partial(_write_blocks, path=staged_path))
    return staged_path


def readable_files(
    spark: SparkSession, files: Sequence[str], staging: str | None = None
) -> list[str]:
    """Return a path for each file that every task can open.

    Remote files are staged under ``staging``, which defaults to the shared scratch folder. A file with a non-empty
    write-ahead log or journal is rejected, since reading the main file alone would lose rows.
    """
    if not files:
        raise ValueError("there is no SQLite file to read")
    for sidecar in (path + suffix for path in files for suffix in SIDECAR_SUFFIXES):
        if Folder(
            spark,
            sidecar if urlparse(sidecar).scheme else f"file:{Path(sidecar).absolute()}",
        ).size():
            raise IntegrityError(
                f"{sidecar} is not empty; checkpoint and close the database before reading it"
            )
    return run_concurrently(
        spark,
        lambda path: (
            path if _is_mounted(path) else _stage_remote_file(spark, path, staging)
        ),
        files,
    )


def read_cells(
    spark: SparkSession,
    files: Sequence[str],
    spec: TableSpec,
    rows_per_task: int = ROWS_PER_TASK,
    staging: str | None = None,
) -> DataFrame:
    """Read a table's declared columns from all files, returning the text of each value as bytes."""
    table = quoted(spec.name)
    names = list(spec.columns)
    select = f"SELECT {', '.join(map(quoted, names))} FROM {table}"
    schema = ", ".join(f"{quoted(name)} binary" for name in names)
    files = readable_files(spark, files, staging)

    paths_df = spark.createDataFrame(pa.table({"path": pa.array(files, pa.string())}))
    starts_df = paths_df.mapInArrow(
        partial(_range_starts, table=table, size=rows_per_task),
        "path string, start bigint",
    )
    starts_df, metrics = scratch.materialize_with_metrics(starts_df, ranges=count("*"))
    read = partial(
        _read_ranges,
        select=f"{select} WHERE rowid >= ? ORDER BY rowid LIMIT {rows_per_task}",
        names=names,
    )
    return starts_df.repartition(max(metrics["ranges"], 1)).mapInArrow(read, schema)


def import_sqlite(
    spark: SparkSession,
    files: Sequence[str],
    spec: TableSpec,
    output: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
    staging: str | None = None,
) -> ImportResult:
    """Read a table from SQLite files, cast it to its declared schema and store it.

    SQLite is dynamically typed. Values that cannot be cast to their column's type are set to null
    and counted; their rows are kept.
    """
    casts = {
        name: cast_from_text(try_validate_utf8(quoted(name)), sql_type)
        for name, sql_type in spec.columns.items()
    }
    failure_counts = {
        name: count_if(isnotnull(quoted(name)) & value.isNull())
        for name, value in casts.items()
    }
    observation = Observation()
    raw_df = read_cells(spark, files, spec, rows_per_task, staging).observe(
        observation, *alias_columns(failure_counts)
    )
    stored_df = store(raw_df.select(*alias_columns(casts)), spec.name, output)
    log.info(
        "cells of %s that did not fit their column: %s", spec.name, observation.get
    )
    return ImportResult(stored_df, observation.get)
