"""Data profiling and data quality checks over a set of tables, each built as a single Spark query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from pressmark.catalog import Catalog
from pressmark.functions import variants
from pressmark.functions.columns import literal_columns, quoted
from pressmark.operators.joins import union_by_name, filter_unmatched

Tables = Mapping[str, DataFrame]
FINDING_COLUMNS = ("table_name", "column_name", "problem", "subject")


def row_counts(tables: Tables) -> DataFrame:
    """Return (table_name, n_rows) for each table, including empty tables."""
    return union_by_name(
        df.select(*literal_columns(table_name=name), count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def column_profile(tables: Tables) -> DataFrame:
    """Return (table_name, column_name, ordinal, data_type, n_rows, n_filled) per column, scanning each table once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        non_null_counts_sql = ", ".join(
            f"count({quoted(column)})" for column in df.columns
        )
        counts = df.selectExpr(
            "count(*) AS n_rows",
            f"posexplode(array({non_null_counts_sql})) AS (place, n_filled)",
        )
        column_name, data_type = (
            get(lit(list(values)), "place") for values in zip(*df.dtypes)
        )
        return counts.select(
            *literal_columns(table_name=name),
            column_name.alias("column_name"),
            expr("place + 1 AS ordinal"),
            data_type.alias("data_type"),
            "n_rows",
            "n_filled",
        )

    return union_by_name(profile_table(name, df) for name, df in tables.items())


def stale_annotations(tables: Tables, catalog: Catalog) -> list[str]:
    """Return the table and ``table.column`` names that are annotated in the catalog but missing from ``tables``."""
    stale = [name for name in catalog if name not in tables]
    for name, df in tables.items():
        stale += [
            f"{name}.{column}"
            for column in sorted(catalog[name].annotated_columns - set(df.columns))
        ]
    return stale


def key_violations(tables: Tables, catalog: Catalog) -> DataFrame:
    """Return (table_name, n_rows) for each table with null or duplicate keys, counting the affected rows."""
    keys = union_by_name(
        df.select(
            *literal_columns(table_name=name),
            col(catalog[name].key).cast("string").alias("key"),
        )
        for name, df in tables.items()
        if catalog[name].key
    )
    violations = (
        keys.groupBy("table_name", "key").count().where("key IS NULL OR count > 1")
    )
    return violations.groupBy("table_name").agg(F.sum("count").alias("n_rows"))


def _select_subjects(df: DataFrame, subject_col: str, **literals: str) -> DataFrame:
    return df.select(
        *literal_columns(**literals), col(subject_col).cast("string").alias("subject")
    )


def _count_subjects(df: DataFrame) -> DataFrame:
    return (
        df.where("subject IS NOT NULL")
        .groupBy(*df.columns)
        .agg(count("*").alias("n_rows"))
    )


def findings(tables: Tables, catalog: Catalog) -> DataFrame:
    """Return (table_name, column_name, problem, subject, n_rows) for each data quality issue.

    ``orphan`` is a foreign key with no parent row, ``repeated_slug`` is a slug duplicated within a
    table, and ``invalid_json`` identifies a row with malformed JSON. Foreign keys are aggregated
    before the lookup, so a heavily skewed key is looked up only once.
    """
    foreign_keys = []
    parent_tables = set()
    slugs = []
    invalid_json = []
    for name, df in tables.items():
        spec = catalog[name]
        for column, parent in spec.parents.items():
            foreign_keys.append(
                _select_subjects(
                    df,
                    column,
                    table_name=name,
                    column_name=column,
                    problem="orphan",
                    parent=parent,
                )
            )
            parent_tables.add(parent)
        if column := spec.unique_slug:
            slugs.append(
                _select_subjects(
                    df,
                    column,
                    table_name=name,
                    column_name=column,
                    problem="repeated_slug",
                )
            )
        for column in spec.json_columns:
            invalid_rows = df.where(~variants.is_valid(column))
            invalid_json.append(
                _select_subjects(
                    invalid_rows,
                    spec.key,
                    table_name=name,
                    column_name=column,
                    problem="invalid_json",
                )
            )

    parent_keys = union_by_name(
        _select_subjects(tables[parent], catalog[parent].key, parent=parent)
        for parent in sorted(parent_tables)
    )
    orphans = filter_unmatched(
        _count_subjects(union_by_name(foreign_keys)), parent_keys, ["parent", "subject"]
    ).drop("parent")
    return union_by_name(
        [
            orphans,
            _count_subjects(union_by_name(slugs)).where("n_rows > 1"),
            _count_subjects(union_by_name(invalid_json)),
        ]
    )
