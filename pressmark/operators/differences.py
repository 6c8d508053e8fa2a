"""Row-level diffs between two database snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    isnull,
    lit,
    when,
)

from pressmark.catalog import Catalog, TableSpec
from pressmark.functions.columns import quoted
from pressmark.operators.audits import Tables
from pressmark.operators.joins import union_by_name

# Length of a SHA-256 hex digest. Strings of at least this many bytes are compared by digest.
DIGEST_LENGTH = 64


def _row_fingerprints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return (table_name, row_id, cells), with values cast to strings and long cells hashed.

    A table without a key is deduplicated and uses the whole row as ``row_id``.
    """
    string_exprs = [f"string({quoted(name)})" for name in spec.columns]
    table_name_expr = f"'{spec.name}' AS table_name"
    if not spec.key:
        row_expr = f"array_join(array({', '.join(string_exprs)}), ',', '')"
        return (
            df.selectExpr(table_name_expr, f"{row_expr} AS row_id")
            .distinct()
            .withColumn("cells", array(lit("")))
        )
    fingerprint_exprs = (
        f"IF(octet_length({expr}) < {DIGEST_LENGTH}, {expr}, sha2({expr}, 256))"
        for expr in string_exprs
    )
    return df.selectExpr(
        table_name_expr,
        f"string({quoted(spec.key)}) AS row_id",
        f"array({', '.join(fingerprint_exprs)}) AS cells",
    )


def diff_rows(old_tables: Tables, new_tables: Tables, catalog: Catalog) -> DataFrame:
    """Return (table_name, row_id, change, changed_columns) for each added, removed or changed row.

    All tables are compared in a single join on unique keys. Long strings are hashed before the join.
    """
    old_df, new_df = (
        union_by_name(
            _row_fingerprints(tables[name], spec) for name, spec in catalog.items()
        )
        for tables in (old_tables, new_tables)
    )
    joined_df = old_df.toDF("table_name", "row_id", "old").join(
        new_df, ["table_name", "row_id"], "full"
    )
    column_names = coalesce(
        *(
            when(col("table_name") == name, lit([*spec.columns]))
            for name, spec in catalog.items()
        )
    )

    def is_changed(_: Column, index: Column) -> Column:
        return ~get("old", index).eqNullSafe(get("cells", index))

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("cells"), "removed")
        .otherwise("changed")
    )
    changed_columns = when(
        change_type == "changed", array_join(F.filter(column_names, is_changed), ",")
    )
    diff_df = joined_df.where("NOT old <=> cells")
    return diff_df.select(
        "table_name",
        "row_id",
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
    )
