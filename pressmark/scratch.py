"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pressmark.errors import PressmarkError
from pressmark.sources.files import TemporaryFolder

# For each active cleanup scope, the temporary folders created since it was entered.
_active_scopes: ContextVar[tuple[list[TemporaryFolder], ...]] = ContextVar(
    "open_blocks", default=()
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise PressmarkError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pressmark-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/pressmark/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared folder. It is removed no later than application exit."""
    folder = TemporaryFolder(spark, f"{shared_folder(spark)}/pressmark")
    for scope_folders in _active_scopes.get():
        scope_folders.append(folder)
    return folder


@contextmanager
def freed_afterwards() -> Iterator[list[TemporaryFolder]]:
    """Remove the temporary folders created in this scope on exit, even on error. Other threads' folders are kept.

    Yields the mutable list of tracked folders. Remove a folder from the list to exclude it from cleanup.
    """
    scope_folders: list[TemporaryFolder] = []
    token = _active_scopes.set((*_active_scopes.get(), scope_folders))
    try:
        yield scope_folders
    finally:
        _active_scopes.reset(token)
        for folder in scope_folders:
            folder.remove()


class IterationCheckpoints:
    """Bounds scratch storage for loops in which each iteration depends only on the previous result."""

    def __init__(self) -> None:
        self._result: list[TemporaryFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, keeping its last materialized table and removing its others and the previous result."""
        with freed_afterwards() as scope_folders:
            yield
            if scope_folders:
                scope_folders[-1:], self._result = self._result, scope_folders[-1:]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read it back, for reuse across branches or iterations.

    Unlike a checkpoint, a written table has accurate size statistics, which Spark uses to plan downstream
    joins, so estimation errors do not compound across iterations. The table is written to its own folder,
    which is removed on application exit, or earlier inside :func:`freed_afterwards`.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark).uri
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def reopen_in_session(materialized_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a materialized DataFrame's files in another session."""
    folders = {
        unquote(file.rpartition("/")[0]) for file in materialized_df.inputFiles()
    }
    return spark.read.schema(materialized_df.schema).parquet(*folders)
