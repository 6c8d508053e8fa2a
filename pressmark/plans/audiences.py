"""Sandboxed SQL access that restricts each audience to its permitted databases."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from contextlib import suppress
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from pressmark import scratch
from pressmark.errors import DisallowedStatementError
from pressmark.functions.columns import literal_columns
from pressmark.functions.sql_helpers import register_helpers
from pressmark.operators import adhoc, publishing
from pressmark.operators.ordering import with_unique_column_names
from pressmark.plans import derived
from pressmark.session import isolated_session
from pressmark.sources.tables import Database, register_views, write_tables
from pressmark.sources.versions import Versions

log = logging.getLogger(__name__)


class Audience:
    """A SQL sandbox exposing the tables in the catalogue of ``db``, plus ``attached`` databases as ``name.table``.

    Each audience has an isolated Spark session. It cannot see views or functions registered by other code, and other
    sessions cannot see its tables. A derived table is unavailable if its source tables are missing.
    """

    def __init__(self, db: Database, attached: Mapping[str, Database] | None = None):
        self._session = isolated_session(db.spark)
        self._db = Database(self._session, db.folder, db.catalog)
        self._attached = {
            name.lower(): Database(
                self._session, attached_db.folder, attached_db.catalog
            )
            for name, attached_db in (attached or {}).items()
        }
        self._seen_words: set[str] = set()
        self._attached_views: set[str] = set()

    def query(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a read-only query. Any other statement is rejected before it reads or modifies data."""
        # Loading a table triggers a file listing, so only load the tables named in the request.
        tokens = (
            set(re.findall(r"\w+", f"{statement} {parameters}".lower()))
            - self._seen_words
        )
        table_names = tokens & self._db.catalog.keys()
        # Expose only the columns present in a stored table's files, so references to withheld columns are rejected.
        register_views(
            stored_tables := self._db.as_stored(
                table_names - set(derived.ARTICLE_TABLES)
            )
        )
        for name in table_names - stored_tables.keys():
            if name in derived.TABLE_BUILDERS or name in self._db:
                with suppress(AnalysisException, ValueError):
                    register_views({name: derived.table(self._db, name)})
        for db_name, db in self._attached.items():
            self._attached_views |= {
                f"{db_name}.{name}"
                for name in db.attach(db_name, tokens & db.catalog.keys())
            }
        register_helpers(self._session, tokens)
        self._seen_words |= tokens
        statement = adhoc.quote_attached_names(statement, self._attached_views)
        return adhoc.run_sandboxed_query(self._session, statement, parameters)

    def answer(
        self, statements: Mapping[str, str], parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run the named statements and union their results by column name, prepending ``statement`` and ``status``.

        A rejected statement yields one row with nulls in the other columns, and the rest still run. The reason is logged.
        """
        if not statements:
            raise ValueError("there is no statement to answer")
        results = []
        for name, statement in statements.items():
            try:
                rows, status = self.query(statement, parameters), "ok"
            except DisallowedStatementError as error:
                log.info("refused %s: %s", name, error)
                rows, status = (
                    self._session.range(1, numPartitions=1).drop("id"),
                    "refused",
                )
            results.append(
                with_unique_column_names(
                    rows.select(*literal_columns(statement=name, status=status), "*")
                )
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            results,
        )


def public_audience(db: Database, output: str | None = None) -> Audience:
    """Write the public subset of a database as a new version under ``output``, and return an audience limited to it."""
    policy = {
        name: allowed
        for name, allowed in publishing.PUBLIC_POLICY.items()
        if name in db.catalog
    }
    with Versions(
        db.spark, output or scratch.new_folder(db.spark, "public")
    ).writing() as version:
        write_tables(
            db.spark,
            publishing.public_tables(db.as_stored(policy), policy),
            version.folder,
        )
    return Audience(Database(db.spark, version.folder, db.catalog))
