"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pressmark.session import session_builder
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a non-UTC time zone with daylight saving time, which must not affect any result."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.stream.error.file={folder / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes each table's rows, given as dicts, to a new folder.

    Omitted columns are null and omitted tables are empty.
    """
    return lambda **rows_by_table: write_folder(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )
