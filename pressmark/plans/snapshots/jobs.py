"""Jobs that build and inspect full snapshots of the editorial database.

Jobs that write data take an ``output`` root, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from pressmark import scratch
from pressmark.catalog import ALL_TABLES, DERIVED, EDITORIAL, Catalog
from pressmark.errors import IntegrityError, SchemaMismatchError
from pressmark.functions.columns import literal_columns
from pressmark.operators import audits, differences, filters, publishing
from pressmark.operators.joins import union_by_name
from pressmark.plans import derived
from pressmark.session import run_concurrently
from pressmark.sources import drift, exports
from pressmark.sources.public_root import PublicRoot, Release
from pressmark.sources.stored_statistics import StoredStatistics
from pressmark.sources.tables import (
    Database,
    Overlay,
    register_views,
    store,
    write_tables,
)
from pressmark.sources.updates import later_state
from pressmark.sources.versions import Versions

log = logging.getLogger(__name__)

EXPORTED_COLUMNS = {
    "posts": ("post_id", "slug", "title", "published", "published_at", "content_html")
}


def build_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    version: int | None = None,
    statistics: str | None = None,
) -> DataFrame:
    """Build a snapshot version with markdown copies and derived tables; returns (table_name, n_rows).

    The version (by default the next one) is committed only after all tables are written. Null or
    duplicate keys fail the build. An interrupted build can be rerun, and a completed version is left
    unchanged. Variable statistics are computed on a separate schedule; pass that job's output path
    as ``statistics`` to include its current results.
    """
    versions = Versions(spark, output or scratch.new_folder(spark, "snapshots"))
    if version is not None and (existing_version := versions.get(version)):
        log.info("version %d is complete already", version)
        return audits.row_counts(
            Database(spark, existing_version.folder).as_stored(EDITORIAL | DERIVED)
        )

    db = Database(spark, folder)
    if key_violations := dict(
        audits.key_violations(
            {name: db[name] for name in EDITORIAL}, EDITORIAL
        ).collect()
    ):
        raise IntegrityError(f"rows with a null or repeated key: {key_violations}")
    tables = derived.snapshot_tables(db)
    if statistics:
        tables["variable_statistics"] = StoredStatistics(spark, statistics).read()
    with versions.writing(version) as new_version:
        return audits.row_counts(write_tables(spark, tables, new_version.folder))


def publish_public_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    private: str | None = None,
    *,
    policy: publishing.Policy = publishing.PUBLIC_POLICY,
) -> DataFrame:
    """Write the public copy of a snapshot; returns (table_name, column_name, n_rows, n_filled) of the copy.

    Only data allowed by the policy is written, including a built snapshot's markdown and derived tables. Files
    are staged and validated in ``private`` before being published to ``output``. The previous copy is then removed.
    """
    root = PublicRoot(spark, output or scratch.new_folder(spark, "public"), private)
    public_tables = publishing.public_tables(
        Database(spark, folder).as_stored(policy), policy
    )
    return root.publish(root.stage(public_tables, policy))


def _stage_release(db: Database, stats_df: DataFrame, root: PublicRoot) -> Release:
    """Stage a release, deriving tables from public rows only so that drafts are never parsed.

    Articles and charts are written first and read back, so any upstream merge runs only once.
    """
    editorial = {name: db[name] for name in EDITORIAL}

    def build_public_db(tables: audits.Tables) -> Database:
        return Overlay(db, publishing.public_tables(tables, publishing.PUBLIC_POLICY))

    def build_release_tables(staged_tables: audits.Tables) -> audits.Tables:
        return derived.snapshot_tables(build_public_db(editorial | staged_tables)) | {
            "variable_statistics": stats_df
        }

    return root.stage(
        derived.source_tables(build_public_db(editorial)),
        publishing.PUBLIC_POLICY,
        build_release_tables,
    )


def _opened(root: PublicRoot, counts_df: DataFrame) -> DataFrame:
    """Register the current release as SQL views and append the unified posts view's profile to ``counts_df``."""
    relations = derived.relations(root.current())
    view = "posts_unified_with_content"
    register_views(relations)
    return counts_df.unionByName(
        audits.column_profile({view: relations[view]}).select(*counts_df.columns)
    )


def release_snapshot(
    spark: SparkSession,
    folder: str,
    output: str,
    statistics: str | None = None,
    private: str | None = None,
) -> DataFrame:
    """Release the public database of a dump or snapshot, with markdown, derived tables and statistics.

    ``statistics`` is the statistics job's output path; if omitted, ``folder`` must contain statistics or data values.
    The release replaces the previous one, as in ``publish_public_snapshot``. Its sixteen relations are then
    registered as SQL views and profiled as (table_name, column_name, n_rows, n_filled).
    """
    db = Database(spark, folder)
    root = PublicRoot(spark, output, private)
    stats_df = (
        StoredStatistics(spark, statistics).read()
        if statistics
        else derived.table(db, "variable_statistics")
    )
    return _opened(root, root.publish(_stage_release(db, stats_df, root)))


def release_public_database(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    private: str | None = None,
) -> DataFrame:
    """Release a folder's tables before and after applying its updates, removing content unpublished in between."""
    db = Database(spark, folder)
    root = PublicRoot(spark, output or scratch.new_folder(spark, "public"), private)
    stats_df = scratch.materialize(derived.table(db, "variable_statistics"))
    initial, updated = run_concurrently(
        spark,
        lambda state: _stage_release(state, stats_df, root),
        (db, later_state(db)),
    )
    root.publish(initial)
    return _opened(root, root.publish(updated))


def diff_snapshots(
    spark: SparkSession,
    folder: str,
    later_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the rows added, removed and changed in each editorial table between two snapshots.

    If ``later_folder`` is omitted, the second snapshot is ``folder`` with its updates applied.
    """
    db = Database(spark, folder)
    after = Database(spark, later_folder) if later_folder else later_state(db)
    before, after = (
        {name: snapshot[name] for name in EDITORIAL} for snapshot in (db, after)
    )
    return store(
        differences.diff_rows(before, after, EDITORIAL), "snapshot_differences", output
    )


def open_snapshot_catalogue(
    spark: SparkSession, folder: str, *, catalog: Catalog | None = None
) -> DataFrame:
    """Register a snapshot's tables as SQL views and return each column's type, counts and annotations.

    Defaults to the editorial tables and any derived relations in the snapshot.
    Logs a warning for each annotation that references a missing table or column.
    """
    tables = (
        Database(spark, folder, catalog).as_stored()
        if catalog
        else derived.relations(Database(spark, folder))
    )
    catalog = catalog or EDITORIAL | {name: ALL_TABLES[name] for name in tables}
    if not tables:
        raise SchemaMismatchError(f"{folder} holds none of the annotated tables")
    for name in audits.stale_annotations(tables, catalog):
        log.warning("the annotations name %s, which the snapshot does not have", name)
    register_views(tables)

    def get_annotation(field: str) -> Column:
        values = lit([getattr(catalog[name], field) or "" for name in tables])
        return map_from_arrays(lit(list(tables)), values)[col("table_name")]

    return audits.column_profile(tables).select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        "n_rows",
        expr("n_rows - n_filled AS n_null"),
        (col("column_name") == get_annotation("label")).alias("is_label"),
        (col("column_name") == get_annotation("sort_descending")).alias(
            "sorts_descending"
        ),
        get_annotation("description").alias("description"),
    )


def validate_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Audit a snapshot for orphaned foreign keys, duplicate slugs and malformed JSON, and write the findings.

    Fails fast if a declared table or column is missing, or a column has the wrong type. Extra columns,
    such as the markdown copies, are allowed. Returns an empty DataFrame for a valid snapshot.
    """
    tables = Database(spark, folder).as_stored(EDITORIAL)
    schema_diffs = {
        name: drift.find_drift(df, EDITORIAL[name]) for name, df in tables.items()
    }
    mismatches = [f"{name} is missing" for name in EDITORIAL if name not in tables]
    mismatches += [
        f"{name}: {diff}"
        for name, diff in schema_diffs.items()
        if diff.missing or diff.retyped
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return store(audits.findings(tables, EDITORIAL), "snapshot_findings", output)


def export_rows(
    spark: SparkSession,
    folder: str,
    table: str = "posts",
    columns: Sequence[str] | None = None,
    formats: Sequence[str] = ("csv", "json"),
    output: str | None = None,
) -> DataFrame:
    """Export a table to ``OUTPUT/FORMAT`` for downstream consumers, then read back and return the exported rows.

    By default, posts are limited to ``EXPORTED_COLUMNS`` and other tables are exported with all columns.
    """
    df = filters.project(
        derived.table(Database(spark, folder), table),
        columns or EXPORTED_COLUMNS.get(table),
    )
    output = output or scratch.new_folder(spark, "export")

    def export(file_format: str) -> DataFrame:
        log.info(
            "exported %s to %s",
            table,
            exports.write_export(df, file_format, f"{output}/{file_format}"),
        )
        exported_df = exports.read_export(
            spark, file_format, f"{output}/{file_format}", df.schema
        )
        return exported_df.select(*literal_columns(file_format=file_format), "*")

    return union_by_name(run_concurrently(spark, export, formats))
