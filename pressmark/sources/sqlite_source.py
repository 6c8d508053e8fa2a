"""A Spark data source that reads one table directly from SQLite files.

Each task reads a range of row IDs. Filters on the integer primary key prune these ranges, and other filters are
pushed down to SQLite so that non-matching rows never reach Python. Because SQLite is dynamically typed, pushed
filters only drop rows that are certain not to match, and Spark re-evaluates every filter.
"""

from __future__ import annotations

import heapq
import json
import sqlite3
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pressmark.functions.columns import quoted
from pressmark.session import pickle_module_by_value
from pressmark.sources.sqlite import FIRST_ROW_ID, ROWS_PER_BATCH, open_file

pickle_module_by_value(__name__)
pickle_module_by_value(quoted.__module__)

LAST_ROW_ID = 2**63 - 1
# Approximate minimum row size on disk, used to cap the number of ranges when row IDs are sparse.
MIN_ROW_BYTES = 16
COMPARISON_OPERATORS = {
    api.EqualTo: "=",
    api.GreaterThan: ">",
    api.GreaterThanOrEqual: ">=",
    api.LessThan: "<",
}
COMPARISON_OPERATORS |= {api.LessThanOrEqual: "<="}
STRING_FILTERS = (
    api.EqualTo,
    api.StringContains,
    api.StringStartsWith,
    api.StringEndsWith,
)
# The strings that Spark accepts when casting to boolean.
BOOLEAN_LITERALS = dict.fromkeys(("1", "t", "true", "y", "yes"), True) | dict.fromkeys(
    ("0", "f", "false", "n", "no"), False
)


def _parse_integer(text: str) -> int | None:
    number = Decimal(text)
    return (
        int(number)
        if FIRST_ROW_ID <= number <= LAST_ROW_ID and number == int(number)
        else None
    )


TEXT_PARSERS: Mapping[str, Callable[[str], Any]] = {
    "bigint": _parse_integer,
    "double": float,
    "string": str,
    "binary": str.encode,
    "boolean": lambda text: BOOLEAN_LITERALS.get(text.strip().lower()),
    "timestamp_ntz": lambda text: (
        datetime.fromisoformat(text).replace(tzinfo=None) if "-" in text[:5] else None
    ),
}
NATIVE_TYPES = {"bigint": int, "double": float, "binary": bytes}


def _cast_cells(cells: Iterable, sql_type: str) -> Iterator:
    """Cast each value to ``sql_type``, yielding None where the cast fails."""
    parse = TEXT_PARSERS[sql_type]
    native_type = NATIVE_TYPES.get(sql_type)
    for cell in cells:
        if cell is not None and type(cell) is not native_type:
            try:
                cell = parse(cell.decode() if isinstance(cell, bytes) else repr(cell))
            except (ValueError, ArithmeticError):
                cell = None
        yield cell


def declared_types(conn: sqlite3.Connection, table: str) -> dict[str, str]:
    """Return the declared type of each column, or an empty dict if the table does not exist."""
    cursor = conn.execute(
        "SELECT name, type FROM pragma_table_xinfo(?) WHERE hidden != 1", (table,)
    )
    return {
        name.decode(): declared_type.decode().upper() for name, declared_type in cursor
    }


def row_id_column(conn: sqlite3.Connection, table: str) -> str | None:
    """Return the primary key that aliases the row ID, else ``_rowid_``, or None for a WITHOUT ROWID table."""
    has_pk_index = conn.execute(
        "SELECT 1 FROM pragma_index_list(?) WHERE origin = 'pk'", (table,)
    ).fetchone()
    key = conn.execute(
        "SELECT name FROM pragma_table_info(?) WHERE pk", (table,)
    ).fetchone()
    if key and not has_pk_index:
        return key[0].decode()
    without_rowid = conn.execute(
        "SELECT 1 FROM pragma_table_list(?) WHERE wr", (table,)
    ).fetchone()
    return None if without_rowid else "_rowid_"


def find_row_id_bounds(
    conn: sqlite3.Connection,
    table: str,
    low: int = FIRST_ROW_ID,
    high: int = LAST_ROW_ID,
) -> list[int]:
    """Return the min and max row ID in ``[low, high]`` using two seeks, or an empty list if no row is in range."""
    queries = (
        f"SELECT {agg}(_rowid_) FROM {quoted(table)} WHERE _rowid_ BETWEEN ? AND ?"
        for agg in ("min", "max")
    )
    bounds = [
        conn.execute(query, (low, high)).fetchone()[0]
        for query in queries
        if low <= high
    ]
    return [] if None in bounds else bounds


def _id_ranges(
    conn: sqlite3.Connection, table: str, low: int, high: int, rows_per_task: int
) -> list[tuple]:
    """Split ``[low, high]`` into ranges by repeatedly bisecting the widest and trimming each half to its row IDs."""
    (file_size,) = conn.execute(
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    ).fetchone()
    ranges, halves = [], [(low, high)]
    while True:
        for first, last in filter(
            None, (find_row_id_bounds(conn, table, *half) for half in halves)
        ):
            heapq.heappush(ranges, (first - last, first, last))
        if (
            not ranges
            or -ranges[0][0] < rows_per_task
            or len(ranges) * rows_per_task * MIN_ROW_BYTES >= file_size
        ):
            return sorted(entry[1:] for entry in ranges)
        _, first, last = heapq.heappop(ranges)
        halves = [(first, (first + last) // 2), ((first + last) // 2 + 1, last)]


def _key_bounds(filters: Iterable[api.Filter], key: str) -> tuple[int, int]:
    low, high = FIRST_ROW_ID, LAST_ROW_ID
    for predicate in (
        predicate for predicate in filters if predicate.attribute == (key,)
    ):
        op = COMPARISON_OPERATORS.get(type(predicate))
        if isinstance(predicate, api.In) and None not in predicate.value:
            low = max(low, min(predicate.value))
            high = min(high, max(predicate.value))
        if op in ("=", ">", ">="):
            low = max(low, predicate.value + (op == ">"))
        if op in ("=", "<", "<="):
            high = min(high, predicate.value - (op == "<"))
    return low, high


def _filter_to_sql(predicate: api.Filter, sql_type: str) -> tuple[str, tuple]:
    """Return a SQL condition and its parameters that match a superset of the rows matching ``predicate``."""
    col = quoted(predicate.attribute[0])
    op = COMPARISON_OPERATORS.get(type(predicate))
    if isinstance(predicate, api.IsNotNull):
        return f"{col} IS NOT NULL", ()
    if sql_type == "bigint" and isinstance(predicate, api.IsNull):
        return f"typeof({col}) != 'integer'", ()
    if sql_type == "bigint" and isinstance(predicate, api.In):
        return (
            f"typeof({col}) != 'integer' OR {col} IN (SELECT value FROM json_each(?))",
            (json.dumps(predicate.value),),
        )
    if sql_type == "bigint" and op:
        return f"typeof({col}) != 'integer' OR {col} {op} ?", (predicate.value,)
    if sql_type == "string" and isinstance(predicate, STRING_FILTERS):
        return f"typeof({col}) != 'text' OR instr({col}, ?)", (predicate.value,)
    if sql_type == "timestamp_ntz" and op:
        date_sql = f"substr({col}, 1, 10) {op.rstrip('=')}= ?"
        return (
            f"{col} NOT GLOB '????-[01]?-??*' OR typeof({col}) != 'text' OR {date_sql}",
            (str(predicate.value.date()),),
        )
    return "1", ()


@dataclass
class _SqlitePartition(api.InputPartition):
    path: str
    statement: str
    parameters: tuple


class SqliteReader(api.DataSourceReader):
    """Reader that scans the full table. Individual files may be missing the table or any of its columns."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._types = {field.name: field.dataType.simpleString() for field in schema}
        self._arrow_schema = to_arrow_schema(schema)
        self._files = json.loads(options["files"])
        self._table = options["table"]
        self._rows_per_task = int(options["rows_per_task"])
        self._filters: list[api.Filter] = []

    def partitions(self) -> list[_SqlitePartition]:
        return [partition for path in self._files for partition in self._parts_of(path)]

    def _parts_of(self, path: str) -> list[_SqlitePartition]:
        with open_file(path) as conn:
            if not (columns := declared_types(conn, self._table)):
                return []
            key = row_id_column(conn, self._table)
            ranges = key and _id_ranges(
                conn, self._table, *_key_bounds(self._filters, key), self._rows_per_task
            )
        clauses = [
            _filter_to_sql(f, self._types[f.attribute[0]])
            for f in self._filters
            if f.attribute[0] in columns
        ]
        projection = ", ".join(
            quoted(name) if name in columns else "NULL" for name in self._types
        )
        query = f"SELECT {projection} FROM {quoted(self._table)} WHERE 1" + "".join(
            f" AND ({sql})" for sql, _ in clauses
        )
        values = tuple(value for _, parameters in clauses for value in parameters)
        if key is None:
            return [_SqlitePartition(path, query, values)]
        return [
            _SqlitePartition(
                path, f"{query} AND _rowid_ BETWEEN ? AND ?", values + bounds
            )
            for bounds in ranges
        ]

    def read(self, partition: _SqlitePartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with open_file(partition.path) as conn:
            cursor = conn.execute(partition.statement, partition.parameters)
            while rows := cursor.fetchmany(ROWS_PER_BATCH):
                columns = [
                    list(_cast_cells(*column))
                    for column in zip(zip(*rows), self._types.values())
                ]
                yield pa.record_batch(columns, schema=self._arrow_schema)


class FilteringSqliteReader(SqliteReader):
    """Reader with filter pushdown. Spark only accepts it if pushdown is enabled in the session."""

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._filters = [
            predicate for predicate in filters if not isinstance(predicate, api.Not)
        ]
        return filters


class SqliteSource(api.DataSource):
    """Requires a schema and the options ``files`` (a JSON array), ``table``, ``rows_per_task`` and ``pushdown``."""

    @classmethod
    def name(cls) -> str:
        return "pressmark_sqlite"

    def reader(self, schema: StructType) -> SqliteReader:
        return (
            FilteringSqliteReader
            if self.options["pushdown"] == "true"
            else SqliteReader
        )(schema, self.options)
