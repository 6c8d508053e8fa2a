"""Tests that compare jobs with their DuckDB reference queries on sample, corrupted and empty tables."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pressmark.catalog import ALL_TABLES
from pressmark.cli import discover_all_jobs
from pressmark.plans.plain_sql import plain_sql
from tests.support import (
    BASE_TABLES,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    write_folder,
)

JOBS = discover_all_jobs()
JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if Path(inspect.getfile(job)).with_name(f"{name}.sql").exists()
]
JOBS_WITHOUT_SQL = [
    name
    for name, job in JOBS.items()
    if name not in JOBS_WITH_SQL
    and job.__code__.co_argcount - len(job.__defaults__ or ()) == 2
]
REQUIRED_COLUMNS = {name: spec.required for name, spec in ALL_TABLES.items()}
REQUIRED_COLUMNS |= {"data_values": ["loaded_at"], "pageviews": ["received_at"]}
# These jobs report table metadata, so they return rows even when the input tables are empty.
CATALOGUES = ("open_snapshot_catalogue", "release_public_database", "lookup_readings")


@pytest.fixture(scope="module")
def damaged(tiny, tmp_path_factory) -> str:
    """Write the sample tables with synthetic corruption: nulls, values copied from other rows and duplicate rows."""
    rng = random.Random(5)
    tables = {}
    for table in BASE_TABLES:
        first_column, *other_columns = ALL_TABLES[table].columns
        rows = read_rows(tiny, table)
        if table == "pageviews" or table.endswith("_revisions"):
            rows = list({row[first_column]: row for row in rows}.values())
        for row in rows:
            for column in other_columns:
                if rng.random() < 0.1:
                    row[column] = rng.choice(rows[:5])[column]
                elif rng.random() < 0.1 and column not in REQUIRED_COLUMNS.get(
                    table, ()
                ):
                    row[column] = None
        tables[table] = (
            rows
            if ALL_TABLES[table].key
            else rows + rng.choices(rows, k=len(rows) // 3)
        )
    return write_folder(tmp_path_factory.mktemp("damaged"), tables)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def outcome(request, spark, small, damaged, empty):
    """Yield a function that returns a job's dtypes and rows for a dataset.

    The selected jobs are submitted up front and run concurrently, each in its own Spark session.
    """
    folders = {"small": small, "damaged": damaged, "empty": empty}

    def run_job(name: str, dataset: str) -> tuple[list, list]:
        result_df = JOBS[name](spark.newSession(), folders[dataset])
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for params in (
            item.callspec.params
            for item in request.session.items
            if item.module is request.module
        ):
            for dataset in (
                [params["tables_kind"]]
                if "tables_kind" in params
                else ["damaged", "empty"]
            ):
                futures[params["name"], dataset] = pool.submit(
                    run_job, params["name"], dataset
                )
        yield lambda name, dataset: futures.pop((name, dataset)).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables_kind", ["small", "damaged", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, outcome, name, tables_kind):
    dtypes, rows = outcome(name, tables_kind)
    with connect_duckdb(request.getfixturevalue(tables_kind)) as connection:
        expected = connection.sql(plain_sql(name))
        assert [column for column, _ in dtypes] == expected.columns
        assert_same_rows(map(tuple, rows), expected.fetchall())


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_same_schema_on_corrupted_and_empty_tables(outcome, name):
    (damaged_dtypes, damaged_rows), (empty_dtypes, empty_rows) = outcome(
        name, "damaged"
    ), outcome(name, "empty")
    assert damaged_dtypes == empty_dtypes
    assert damaged_rows
    assert not empty_rows or name in CATALOGUES
