"""Allowlist-based filtering and validation for the public export of a database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from pressmark.catalog import ALL_TABLES
from pressmark.errors import IntegrityError, SchemaMismatchError
from pressmark.functions.columns import quoted
from pressmark.operators.audits import Tables, column_profile, row_counts
from pressmark.operators.joins import filter_matched, filter_unmatched
from pressmark.session import run_concurrently


@dataclass(frozen=True)
class TableAllowlist:
    """The public columns and rows of one table. Anything not listed stays private.

    ``rows`` is a SQL predicate. ``parents`` maps a foreign key column to a table listed earlier in the policy:
    a row with a non-null foreign key is public only if it references a public row of that table.
    ``extras`` lists optional columns and ``is_extra`` marks an optional table; the source may omit either.
    """

    columns: tuple[str, ...]
    rows: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    extras: tuple[str, ...] = ()
    is_extra: bool = False


Policy = Mapping[str, TableAllowlist]


def _allow_declared_columns(table: str, **options) -> TableAllowlist:
    return TableAllowlist(tuple(ALL_TABLES[table].columns), **options)


PUBLIC_POLICY: Policy = {
    "posts": _allow_declared_columns("posts", rows="published", extras=("markdown",)),
    "posts_gdocs": _allow_declared_columns(
        "posts_gdocs", rows="published", extras=("markdown",)
    ),
    "charts": _allow_declared_columns("charts"),
    "slug_redirects": _allow_declared_columns("slug_redirects"),
    "variables": _allow_declared_columns("variables"),
    "datasets": _allow_declared_columns("datasets"),
    "sources": _allow_declared_columns("sources"),
    "tags": _allow_declared_columns("tags"),
    "tag_links": _allow_declared_columns("tag_links", parents={"post_id": "posts"}),
    "users": TableAllowlist(("user_id", "full_name")),
    "post_links": _allow_declared_columns(
        "post_links", parents={"post_id": "posts"}, is_extra=True
    ),
    "post_charts": _allow_declared_columns(
        "post_charts", parents={"post_id": "posts"}, is_extra=True
    ),
    "posts_unified": _allow_declared_columns(
        "posts_unified", parents=ALL_TABLES["posts_unified"].parents, is_extra=True
    ),
    "charts_broken_origin_url": _allow_declared_columns(
        "charts_broken_origin_url", is_extra=True
    ),
    "variable_statistics": _allow_declared_columns(
        "variable_statistics", is_extra=True
    ),
}


def _keys(tables: Tables, parent: str, column: str) -> DataFrame:
    return tables[parent].select(col(ALL_TABLES[parent].key).alias(column))


def public_tables(tables: Tables, policy: Policy) -> dict[str, DataFrame]:
    """Return only the tables, rows and columns that the policy allows."""
    public: dict[str, DataFrame] = {}
    for name, allowlist in policy.items():
        if name not in tables:
            if allowlist.is_extra:
                continue
            raise SchemaMismatchError(f"the table {name} is missing")
        df = tables[name].where(allowlist.rows) if allowlist.rows else tables[name]
        for column, parent in allowlist.parents.items():
            matched = filter_matched(
                df.where(isnotnull(column)), _keys(public, parent, column), column
            )
            df = df.where(isnull(column)).unionByName(matched)
        optional_cols = [column for column in allowlist.extras if column in df.columns]
        public[name] = df.select(
            *map(quoted, dict.fromkeys([*allowlist.columns, *optional_cols]))
        )
    return public


def verify_public(exported_tables: Tables, policy: Policy) -> DataFrame:
    """Validate tables read back from storage against the policy, raising ``IntegrityError`` on any violation.

    Returns the profile (table_name, column_name, n_rows, n_filled). It is collected during validation,
    so it remains usable after the files are removed.
    """
    violations, invalid_rows = [], {}
    for name, df in exported_tables.items():
        allowlist = policy.get(name, TableAllowlist(()))
        private_cols = set(df.columns) - {*allowlist.columns, *allowlist.extras}
        violations += [f"the column {name}.{column}" for column in sorted(private_cols)]
        if allowlist.rows:
            invalid_rows[f"{name} that fail '{allowlist.rows}'"] = df.where(
                f"({allowlist.rows}) IS NOT TRUE"
            )
        for column, parent in allowlist.parents.items():
            unmatched = filter_unmatched(
                df.where(isnotnull(column)),
                _keys(exported_tables, parent, column),
                column,
            )
            invalid_rows[f"{name} that belong to private {parent}"] = unmatched

    profile = column_profile(exported_tables).select(
        "table_name", "column_name", "n_rows", "n_filled"
    )
    # Run the row checks as one query so they can reuse a parent table's keys.
    checks = [profile, row_counts(invalid_rows)] if invalid_rows else [profile]
    profile_arrow, *count_tables = run_concurrently(
        profile.sparkSession, lambda check: check.toArrow(), checks
    )
    counts = (
        row.values() for count_table in count_tables for row in count_table.to_pylist()
    )
    if violations := violations + [
        f"{count} rows of {description}" for description, count in counts if count
    ]:
        raise IntegrityError("the public copy would expose " + "; ".join(violations))
    return profile.sparkSession.createDataFrame(profile_arrow)
