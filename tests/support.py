"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from html.parser import HTMLParser
from io import StringIO
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pressmark.catalog import ALL_TABLES, INPUTS
from pressmark.scratch import shared_folder
from pressmark.sources.files import Folder

BASE_TABLES = list(INPUTS)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    columns = ALL_TABLES[table].columns
    assert all(set(row) <= set(columns) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_folder(folder: Path, rows_by_table: Mapping[str, Sequence[Mapping]]) -> str:
    for table in BASE_TABLES:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (0, 0) if value is None else (1, 0) if value != value else (2, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, sql_type: str = "string"
) -> list:
    """Evaluate ``column_fn(column_name)`` over a column of ``values`` and return the results."""
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, ARROW_TYPES[sql_type])}),
        f"value {sql_type}",
    )
    return [row[0] for row in df.select(column_fn("value")).collect()]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in BASE_TABLES:
        path = Path(folder, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, or the final plan if ``df`` has already been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows read by its scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).longMetric("numOutputRows").value() for i in range(scans.size())
    )


def rows_shuffled(df: DataFrame) -> int:
    """Return the row count of the largest shuffle. ``df`` must already have been collected."""
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\([^)]*rowCount=([^,)]+)",
        formatted_plan(df),
    )
    return int(max(map(float, counts)))


def formatted_plan(df: DataFrame) -> str:
    """Return the formatted plan, which includes shuffle row counts after execution."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class _VisibleTextParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.pieces: list[str] = []

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.pieces.append(data)

    def _gap(self, *_):
        self.pieces.append(" ")

    handle_starttag = handle_endtag = handle_comment = handle_decl = _gap


def html_prose(html: str | None) -> str:
    """Extract visible text from HTML using the standard library parser."""
    parser = _VisibleTextParser()
    parser.feed(html or "")
    parser.close()
    return re.sub(r"\s+", " ", "".join(parser.pieces))


def parse_json(text: str | None):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def document_prose(json_text: str | None) -> str:
    """Extract visible text from a JSON document by recursively collecting its ``text`` fields."""

    def extract_texts(key, value) -> list[str]:
        if isinstance(value, (dict, list)):
            children = value.items() if isinstance(value, dict) else enumerate(value)
            return [text for child in children for text in extract_texts(*child)]
        return [value] if key == "text" and isinstance(value, str) else []

    return re.sub(r"\s+", " ", " ".join(extract_texts(None, parse_json(json_text))))


def split_words(text: str) -> list[str]:
    """Split text into runs of letters and decimal digits, preserving case."""
    return [
        "".join(run)
        for is_word, run in groupby(text, lambda c: c.isalpha() or c.isdecimal())
        if is_word
    ]


def scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables currently stored in the shared folder."""
    return {
        name
        for name in Folder(spark, shared_folder(spark)).names("pressmark")
        if name.startswith("intermediate")
    }
