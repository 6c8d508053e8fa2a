"""SparkSession defaults and job execution helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The remaining settings speed up jobs on small tables by increasing parallelism and reducing planning overhead.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8


def session_builder(name: str = "pressmark") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. None of them affect job results."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_with_overrides(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Clone the session and override settings on the clone, without affecting ``spark`` or its other jobs."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in values.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits settings but not temporary views, functions or variables."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key) or key.startswith("spark.pressmark."):
            new_session.conf.set(key, value)
    return new_session


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the task count needed to limit each task to about ``per_task`` units of work, with at least one per core.

    Spark sizes tasks by shuffle bytes, which underestimate the work when rows compress well or fan out within a task.
    """
    return max(spark.sparkContext.defaultParallelism, -(-amount // per_task))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
