"""Apply a folder's revisions and later dumps to the editorial tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from pressmark.catalog import TABLES_BY_DUMP, EDITORIAL, TableSpec
from pressmark.operators.joins import materialize_side
from pressmark.operators.statistics import latest_per_key
from pressmark.session import run_concurrently
from pressmark.sources.tables import Database, Overlay


def _newest(db: Database, spec: TableSpec) -> DataFrame:
    latest_df = latest_per_key(db[f"{spec.name}_revisions"], spec.key, "revision_id")
    return latest_df.where("NOT deleted").select(*spec.columns)


def _apply_revisions(db: Database, spec: TableSpec) -> DataFrame:
    """Apply the latest revision of each article as an upsert or delete.

    The revised ids are broadcast when there are few enough, which avoids shuffling the unchanged articles.
    """
    revisions_df = db[f"{spec.name}_revisions"]
    revised_ids_df, is_small = materialize_side(
        revisions_df.select(spec.key).distinct()
    )
    unchanged_df = db[spec.name].join(
        broadcast(revised_ids_df) if is_small else revised_ids_df, spec.key, "left_anti"
    )
    return unchanged_df.unionByName(_newest(db, spec))


def _extract_dump_table(dump_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract one table from a dump, dropping incomplete rows and keeping the latest entry per key."""
    df = dump_df.where(col("table_name") == spec.name).select("entry_id", *spec.columns)
    df = df.dropna(subset=[name for name in (spec.key, *spec.required) if name])
    return (latest_per_key(df, spec.key, "entry_id") if spec.key else df).select(
        *spec.columns
    )


def later_state(db: Database, names: Iterable[str] = tuple(EDITORIAL)) -> Database:
    """Return a database of the named editorial tables with revisions and later dumps applied."""
    dump_by_table = {
        table: dump for dump, tables in TABLES_BY_DUMP.items() for table in tables
    }

    def load_table(name: str) -> tuple[str, DataFrame]:
        return name, (
            _extract_dump_table(db[dump_by_table[name]], EDITORIAL[name])
            if name in dump_by_table
            else _apply_revisions(db, EDITORIAL[name])
        )

    return Overlay(db, dict(run_concurrently(db.spark, load_table, names)))


def revised_articles(db: Database) -> Database:
    """Return a database of only the revised articles, at their latest revision and excluding deleted ones."""
    return Overlay(
        db, {name: _newest(db, EDITORIAL[name]) for name in ("posts", "posts_gdocs")}
    )
