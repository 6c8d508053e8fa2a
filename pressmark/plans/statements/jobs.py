"""Jobs that run batches of user-supplied SQL and demonstrate the SQL helper functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pressmark.functions.sql_helpers import TABLE_HELPERS, register_helpers
from pressmark.plans.audiences import Audience
from pressmark.sources.tables import Database

NUMBERS_IN_DESCRIPTIONS = """
    SELECT source_id, entry.member, entry.json_type, found.position, found.matched
    FROM {sources}
    JOIN LATERAL json_members_outer(description, '$') AS entry
    JOIN LATERAL pattern_matches_outer(IF(entry.json_type = 'string', entry.value, NULL), :pattern) AS found
    WHERE entry.member IS NOT NULL
"""


def answer_statements(
    spark: SparkSession,
    folder: str,
    statements: Mapping[str, str],
    parameters: Mapping[str, Any] | None = None,
    tables: Sequence[str] | None = None,
    attach: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an audience's named SQL statements, rejecting any that write or access data outside the allowed tables.

    Statements can query the folder's ``tables`` (all by default) and those in ``attach`` folders as ``database.table``.
    """
    db = Database(spark, folder)
    attached_dbs = {
        name: Database(spark, path) for name, path in (attach or {}).items()
    }
    return Audience(db if tables is None else db.only(*tables), attached_dbs).answer(
        statements, parameters
    )


def sql_table_helpers(
    spark: SparkSession, folder: str, pattern: str = r"[0-9]+(?:\.[0-9]+)?"
) -> DataFrame:
    """Register the table-valued SQL functions and chain two of them to extract numbers from source descriptions.

    Each top-level JSON member of a description produces one row per match, or a single row if nothing matches.
    """
    register_helpers(spark, TABLE_HELPERS)
    return spark.sql(
        NUMBERS_IN_DESCRIPTIONS,
        {"pattern": pattern},
        sources=Database(spark, folder)["sources"],
    )
