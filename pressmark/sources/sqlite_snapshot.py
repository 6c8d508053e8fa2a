"""Query a snapshot directly from its SQLite files."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from pressmark.catalog import ALL_TABLES, Catalog
from pressmark.functions.columns import quoted
from pressmark.functions.sql_helpers import register_helpers
from pressmark.operators import adhoc
from pressmark.session import isolated_session
from pressmark.sources import sqlite_source
from pressmark.sources.sqlite import ROWS_PER_TASK, open_file, readable_files
from pressmark.sources.sqlite_source import SqliteSource
from pressmark.sources.tables import register_views

PUSHDOWN_CONFIG_KEY = "spark.sql.python.filterPushdown.enabled"
# Spark types for columns missing from the catalog. The first pattern that matches the declared type applies.
TYPE_AFFINITIES = {
    "INT": "bigint",
    "CHAR|CLOB|TEXT": "string",
    "BLOB": "binary",
    "REAL|FLOA|DOUB|NUM|DEC": "double",
}
TYPE_AFFINITIES |= {"BOOL": "boolean", "DATE|TIMESTAMP": "timestamp_ntz", "": "string"}
USER_TABLES_QUERY = r"SELECT name FROM pragma_table_list WHERE type = 'table' AND name NOT LIKE 'sqlite\_%' ESCAPE '\'"


def _register_source(spark: SparkSession) -> None:
    """Register the data source on ``spark`` and the thread's active session, since Spark looks it up in both."""
    for session in (spark, SparkSession.active()):
        session._jsparkSession.setActiveSession(session._jsparkSession)
        session.dataSource.register(SqliteSource)


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add an always-true filter that stops Spark from pushing down any later filters.

    Spark keeps one set of pushed filters per loaded Python data source, and all of its scans share the latest
    set. A loaded source must therefore always be scanned with the same filters.
    """
    return df.where(spark_partition_id() >= 0)


def _count_table_scans(df: DataFrame) -> Counter[str]:
    """Count the scans of each table in the optimized plan, including subqueries."""
    as_list = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = (
        leaf
        for subplan in (plan, *as_list(plan.subqueriesAll()))
        for leaf in as_list(subplan.collectLeaves())
    )
    scans = (leaf for leaf in leaves if leaf.nodeName() == "DataSourceV2ScanRelation")
    return Counter(scan.relation().options().get("table") for scan in scans)


class SqliteSnapshot:
    """The tables in a set of SQLite files, accessed by name. A table's rows may be split across files arbitrarily.

    Column types come from ``catalog`` where available, and values that cannot be cast are read as null.
    Files in a mounted folder are neither copied nor modified. SQLite cannot open remote files, so those are first
    staged by :func:`pressmark.sources.sqlite.readable_files`.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[str],
        catalog: Catalog = ALL_TABLES,
        rows_per_task: int = ROWS_PER_TASK,
        staging: str | None = None,
    ):
        self._spark = spark
        self._files = readable_files(spark, files, staging)
        self._rows_per_task = rows_per_task
        self.tables: dict[str, dict[str, str]] = {}
        for path in self._files:
            with open_file(path) as conn:
                for name in [
                    name.decode() for (name,) in conn.execute(USER_TABLES_QUERY)
                ]:
                    catalog_types = catalog[name].columns if name in catalog else {}
                    for column, declared_type in sqlite_source.declared_types(
                        conn, name
                    ).items():
                        raw_type = catalog_types.get(column, declared_type).upper()
                        sql_type = next(
                            dtype
                            for regex, dtype in TYPE_AFFINITIES.items()
                            if re.search(regex, raw_type)
                        )
                        self.tables.setdefault(name, {}).setdefault(column, sql_type)
        _register_source(spark)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a full table that is safe to use in any query. Use :meth:`where` or :meth:`sql` for pushdown."""
        return self._load(self._spark, name, pushdown=False)

    def where(self, name: str, condition: Column | str) -> DataFrame:
        """Return the rows matching ``condition``. A range filter on the integer key scans only that range."""
        return _with_pushdown_barrier(
            self._load(self._spark, name, pushdown=True).where(condition)
        )

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        pushdown: bool = True,
    ) -> DataFrame:
        """Run a read-only query restricted to these tables, with the SQL helpers registered.

        Filters are pushed down to every table that is scanned only once. ``pushdown`` does not affect the result.
        """
        session = isolated_session(self._spark)
        query_text = f"{statement} {parameters}".lower()
        _register_source(session)
        register_helpers(session, re.findall(r"\w+", query_text))
        referenced_tables = [name for name in self.tables if name.lower() in query_text]

        def run_query(tables: Collection[str], with_pushdown: bool) -> DataFrame:
            register_views(
                {
                    quoted(name): self._load(session, name, with_pushdown)
                    for name in tables
                }
            )
            return _with_pushdown_barrier(
                adhoc.run_sandboxed_query(session, statement, parameters)
            )

        result_df = run_query(referenced_tables, pushdown)
        multi_scan_tables = pushdown and [
            name for name, count in _count_table_scans(result_df).items() if count > 1
        ]
        return run_query(multi_scan_tables, False) if multi_scan_tables else result_df

    def row_id_bounds(self, name: str) -> tuple[int, int] | None:
        """Return a table's min and max row ID (its integer primary key, if it has one) without a full scan."""
        bounds = []
        for path in self._files:
            with open_file(path) as conn:
                bounds += (
                    sqlite_source.find_row_id_bounds(conn, name)
                    if sqlite_source.declared_types(conn, name)
                    else ()
                )
        return (min(bounds), max(bounds)) if bounds else None

    def _load(self, session: SparkSession, name: str, pushdown: bool) -> DataFrame:
        if name not in self.tables:
            raise ValueError(
                f"unknown table {name!r}; the tables are {', '.join(self.tables)}"
            )
        if pushdown:
            session.conf.set(PUSHDOWN_CONFIG_KEY, "true")
        schema = ", ".join(
            f"{quoted(column)} {sql_type}"
            for column, sql_type in self.tables[name].items()
        )
        reader = session.read.format(SqliteSource.name()).schema(schema)
        options = {
            "files": json.dumps(self._files),
            "table": name,
            "rows_per_task": self._rows_per_task,
        }
        return reader.load(**options, pushdown=pushdown)
