"""Tests for querying SQLite files in place. All rows, including values with mismatched types, are synthetic."""

import json
import sqlite3
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from pressmark.errors import DisallowedStatementError
from pressmark.plans.ingestion.jobs import query_sqlite
from pressmark.sources.sqlite_snapshot import SqliteSnapshot
from pressmark.sources.sqlite_source import FilteringSqliteReader
from tests.support import collect_tuples

NOON = datetime(2024, 3, 10, 12)
NAMES = ["Forest_", "forest_ area", "", None, 17, b"Forest_ bytes", b"\xff"]
DATASETS = [1, 2, "n/a", None, 2.0, 2.5, " 2", 10**30 / 1]
TIMES = [
    "2024-03-10T12:00:00.000001",
    "2024-03-10 11:00:00",
    "2024-03-09",
    "2024-W11-1",
    "soon",
    None,
    20240311,
]


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> list[str]:
    folder = tmp_path_factory.mktemp("sqlite")
    db_specs = {
        "low.db": (
            range(400),
            "CREATE TABLE notes (k TEXT PRIMARY KEY, v REAL) WITHOUT ROWID; INSERT INTO notes VALUES ('a', 1)",
        ),
        "high.db": (
            [*range(1000, 1200), 2**63 - 1],
            "CREATE TABLE datasets (dataset_id, dataset_name); INSERT INTO datasets VALUES (2, 'Trees')",
        ),
    }
    for name, (keys, script) in db_specs.items():
        with closing(sqlite3.connect(folder / name)) as conn, conn:
            conn.executescript(script)
            columns = (
                "variable_id INTEGER PRIMARY KEY, variable_name, dataset_id, created_at"
            )
            conn.execute(f"CREATE TABLE variables ({columns})")
            rows = [
                (key, NAMES[key % 7], DATASETS[key % 8], TIMES[key // 7 % 7])
                for key in keys
            ]
            conn.executemany("INSERT INTO variables VALUES (?, ?, ?, ?)", rows)
    return [str(folder / name) for name in db_specs]


@pytest.mark.parametrize(
    ("test", "passes"),
    [
        (api.GreaterThan(("variable_id",), 1100), lambda key: key > 1100),
        (api.GreaterThan(("variable_id",), 2**63 - 1), lambda key: False),
        (api.LessThanOrEqual(("variable_id",), 7), lambda key: key <= 7),
        (api.In(("variable_id",), (3, 1003)), lambda key: key in (3, 1003)),
        (api.EqualTo(("dataset_id",), 2), lambda key: key == 2),
        (api.IsNull(("dataset_id",)), lambda key: key is None),
        (
            api.StringContains(("variable_name",), "Forest_"),
            lambda name: "Forest_" in (name or ""),
        ),
        (api.EqualTo(("variable_name",), "17"), lambda name: name == "17"),
        (api.GreaterThan(("created_at",), NOON), lambda ts: ts and ts > NOON),
        (
            api.LessThan(("created_at",), NOON.replace(day=9)),
            lambda ts: ts and ts < NOON.replace(day=9),
        ),
    ],
)
def test_filter_pushdown_prunes_rows_without_dropping_matches(
    spark, files, test, passes
):
    def read_rows(*filters: api.Filter) -> list[dict]:
        schema = StructType.fromDDL(
            "variable_id long, variable_name string, dataset_id long, created_at timestamp_ntz"
        )
        options = {
            "files": json.dumps(files),
            "table": "variables",
            "rows_per_task": "50",
        }
        reader = FilteringSqliteReader(schema, options)
        reader.pushFilters(list(filters))
        return [
            row
            for partition in reader.partitions()
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]

    all_rows, filtered_rows, (column,) = read_rows(), read_rows(test), test.attribute
    assert len(filtered_rows) < len(all_rows) == 601
    assert [row for row in filtered_rows if passes(row[column])] == [
        row for row in all_rows if passes(row[column])
    ]


def test_key_range_filter_prunes_partitions(spark, files):
    snapshot = SqliteSnapshot(spark.newSession(), files, rows_per_task=100)
    condition = "variable_id BETWEEN 1008 AND 1012"
    full_df = snapshot["variables"]
    filtered_df = snapshot.where("variables", condition)
    assert (filtered_df.rdd.getNumPartitions(), full_df.rdd.getNumPartitions()) == (
        1,
        7,
    )
    expected = [
        (1008, "Forest_", 1),
        (1009, "forest_ area", 2),
        (1010, "", None),
        (1011, None, None),
        (1012, "17", 2),
    ]
    assert (
        collect_tuples(filtered_df.drop("created_at"))
        == collect_tuples(full_df.where(condition).drop("created_at"))
        == expected
    )
    assert (
        filtered_df.where("variable_id = 1008")
        .union(filtered_df.where("variable_id = 1012"))
        .count()
        == 2
    )
    assert snapshot.where("variables", "variable_id < 0").count() == 0
    assert snapshot.row_id_bounds("variables") == (0, 2**63 - 1)


def test_sql_joins_tables_by_name_without_modifying_files(spark, files):
    folder = Path(files[0]).parent
    original_bytes = {path: path.read_bytes() for path in folder.iterdir()}
    join_sql = """SELECT variable_id, created_at, dataset_name, (SELECT sum(v) FROM notes) AS total
                FROM variables JOIN datasets USING (dataset_id) WHERE variable_id < :below"""
    expected = [(key, NOON.replace(microsecond=1), "Trees", 1.0) for key in (1, 4, 6)]
    assert (
        collect_tuples(query_sqlite(spark, str(folder), join_sql, {"below": 7}))
        == expected
    )

    snapshot = SqliteSnapshot(spark.newSession(), files, rows_per_task=100)
    assert (
        snapshot.sql(
            "SELECT * FROM variables WHERE variable_id = 5"
        ).rdd.getNumPartitions()
        == 1
    )
    union_sql = " UNION ALL ".join(
        f"SELECT variable_id FROM variables WHERE variable_id = {key}"
        for key in (5, 1005)
    )
    assert (
        collect_tuples(snapshot.sql(union_sql))
        == collect_tuples(snapshot.sql(union_sql, pushdown=False))
        == [(5,), (1005,)]
    )
    with pytest.raises(DisallowedStatementError):
        snapshot.sql("DELETE FROM variables")
    assert {path: path.read_bytes() for path in folder.iterdir()} == original_bytes
