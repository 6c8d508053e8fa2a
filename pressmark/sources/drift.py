"""Detect and handle schema drift across table snapshots."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from pressmark.catalog import TableSpec
from pressmark.functions.columns import quoted
from pressmark.operators.joins import union_by_name

log = logging.getLogger(__name__)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Drift:
    """Differences from a table's declared schema. ``retyped`` maps each mismatched column to its actual type."""

    missing: tuple[str, ...]
    unknown: tuple[str, ...]
    retyped: Mapping[str, str]

    def __bool__(self) -> bool:
        return bool(self.missing or self.unknown or self.retyped)


def find_drift(df: DataFrame, spec: TableSpec) -> Drift:
    actual_types = dict(df.dtypes)
    return Drift(
        missing=tuple(name for name in spec.columns if name not in actual_types),
        unknown=tuple(name for name in actual_types if name not in spec.columns),
        retyped={
            name: sql_type
            for name, sql_type in actual_types.items()
            if spec.columns.get(name, sql_type) != sql_type
        },
    )


def cast_from_text(column: Column, sql_type: str) -> Column:
    """Cast a string column to ``sql_type``, with null for invalid values: "7.0" is a valid integer, "7.5" is not."""
    if sql_type not in INTEGER_TYPES:
        return column.try_cast(sql_type)
    decimal_value = column.try_cast("decimal(38,18)")
    return coalesce(
        column.try_cast(sql_type),
        when(decimal_value % 1 == 0, decimal_value.try_cast(sql_type)),
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform a DataFrame to its declared schema, matching columns by name and preserving all rows.

    Missing columns are filled with nulls and unknown columns are dropped. Columns with a type mismatch
    are cast via string, which works for every type and never silently truncates a fraction.
    """
    drift = find_drift(df, spec)

    def conform_column(name: str, sql_type: str) -> Column:
        if name in drift.missing:
            return lit(None).cast(sql_type)
        column = col(quoted(name))
        return (
            cast_from_text(column.cast("string"), sql_type)
            if name in drift.retyped
            else column
        )

    return df.select(
        *(
            conform_column(name, sql_type).alias(name)
            for name, sql_type in spec.columns.items()
        )
    )


def read_with_drift_report(
    spark: SparkSession, paths: Mapping[str, str], spec: TableSpec
) -> tuple[DataFrame, dict[str, Drift]]:
    """Read and union the named snapshots of a table, and report the schema drift of each.

    A leading ``snapshot`` column holds the name of each row's source snapshot.
    """
    snapshots = {name: spark.read.parquet(path) for name, path in paths.items()}
    report = {name: find_drift(df, spec) for name, df in snapshots.items()}
    for name, drift in report.items():
        log.info("%s in snapshot %s: %s", spec.name, name, drift or "as declared")
    conformed_dfs = (
        conform_to_schema(df, spec).select(lit(name).alias("snapshot"), "*")
        for name, df in snapshots.items()
    )
    return union_by_name(conformed_dfs), report
