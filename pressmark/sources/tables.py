"""Folders of Parquet tables, each stored as ``FOLDER/NAME.parquet`` (a file or a directory)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pressmark import scratch
from pressmark.catalog import ALL_TABLES, Catalog
from pressmark.functions.columns import quoted
from pressmark.session import run_concurrently
from pressmark.site import Site
from pressmark.sources.files import Folder
from pressmark.sources.versions import Versions

SUFFIX = ".parquet"
SMALL_TABLE_BYTES = 16 * 2**20
MAX_REPARTITION_COUNT = 64


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}{SUFFIX}"


class Database:
    """The tables in one folder: a raw dump, a snapshot version or a public copy.

    ``database[name]`` reads a table with its declared schema. The file listing is cached, so all
    parts of a job see the same files.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog = ALL_TABLES):
        self.spark = spark
        self.folder = str(folder)
        self.catalog = catalog
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def site(self) -> Site:
        return Site.from_session(self.spark)

    @cached_property
    def _files(self) -> Folder:
        return Folder(self.spark, self.folder)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(name + SUFFIX)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.catalog:
            raise ValueError(
                f"unknown table {name!r}; the tables are {', '.join(self.catalog)}"
            )
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(self.catalog[name].ddl).parquet(
                table_path(self.folder, name)
            )
        return self._opened[name]

    def only(self, *names: str) -> Database:
        """Return a database over the same folder, restricted to the given tables."""
        if unknown := set(names) - self.catalog.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        return Database(
            self.spark, self.folder, {name: self.catalog[name] for name in names}
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it by key if it is small.

        Spark would otherwise read a small table in only one or two tasks. Larger tables are not shuffled.
        """
        df = self[name]
        if not self._files.is_smaller(name + SUFFIX, SMALL_TABLE_BYTES):
            return df
        return df.repartition(
            min(self.spark.sparkContext.defaultParallelism, MAX_REPARTITION_COUNT),
            self.catalog[name].key,
        )

    def as_stored(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Read the given tables with schemas inferred from their files, skipping any that do not exist."""
        existing = [
            name for name in (self.catalog if names is None else names) if name in self
        ]
        tables = run_concurrently(
            self.spark,
            lambda name: self.spark.read.parquet(table_path(self.folder, name)),
            existing,
        )
        return dict(zip(existing, tables))

    def attach(
        self, database: str, names: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Register tables as read-only views named ``database.table`` (backtick-quoted) and return them.

        The views are temporary, so they are invisible to other sessions and do not modify any shared catalog.
        """
        tables = {
            name: self[name]
            for name in (self.catalog if names is None else names)
            if name in self
        }
        register_views(
            {quoted(f"{database}.{name}"): df for name, df in tables.items()}
        )
        return tables


class Overlay(Database):
    """A database that serves only the given DataFrames in place of its stored tables."""

    def __init__(self, db: Database, tables: Mapping[str, DataFrame]):
        super().__init__(db.spark, db.folder, db.catalog)
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def as_stored(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        return {
            name: self[name]
            for name in (self._tables if names is None else names)
            if name in self
        }


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register tables as temp views. The projection blocks inserts, which Spark allows on a bare file relation."""
    for name, df in tables.items():
        df.select("*").createOrReplaceTempView(name)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables concurrently to a new folder and return DataFrames that read the written files."""

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(table_path(folder, name))
        return spark.read.schema(tables[name].schema).parquet(table_path(folder, name))

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))


def store(rows: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write a result as the next version under ``OUTPUT/NAME`` and return the stored table.

    Without ``output``, it is written to a new folder under ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    with Versions(
        spark, f"{output}/{name}" if output else scratch.new_folder(spark, name)
    ).writing() as version:
        return write_tables(spark, {name: rows}, version.folder)[name]


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table from the latest complete version under ``root``, prepending a ``version`` column."""
    version = Versions(spark, root).latest()
    return spark.read.parquet(table_path(version.folder, name)).select(
        lit(version.number).alias("version"), "*"
    )
