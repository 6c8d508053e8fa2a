"""Run user-supplied SQL in a read-only sandbox restricted to the allowed views."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from pressmark.errors import DisallowedStatementError

# Query plan nodes that execute arbitrary code, mapped to their user-facing SQL names.
SIDE_EFFECT_NODES = {
    "ScriptTransformation": "TRANSFORM",
    "CallMethodViaReflection": "reflect",
    "TryReflect": "try_reflect",
}
# Leaf nodes that do not read from storage.
ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
# Matches string literals and comments so they can be skipped, and captures one- or two-part identifiers.
SQL_TOKEN_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/|(\w+|`[^`]*`)(?:\s*\.\s*(\w+|`[^`]*`|\*))?""",
    re.DOTALL,
)


def quote_attached_names(statement: str, views: Collection[str]) -> str:
    """Backtick-quote each ``database.table`` that names one of the session's ``views``, as Spark requires.

    ``table.column`` references still resolve, unless the statement has another relation with the same name.
    """

    def parse_identifier(match: re.Match) -> tuple[str, str]:
        return tuple((part or "").strip("`").lower() for part in match.groups())

    identifiers = {
        parse_identifier(match) for match in SQL_TOKEN_PATTERN.finditer(statement)
    }
    referenced_views = [
        identifier for identifier in identifiers if ".".join(identifier) in views
    ]

    def rewrite_identifier(match: re.Match) -> str:
        first, second = parse_identifier(match)
        if (first, second) in referenced_views:
            return f"`{first}.{second}`"
        databases = [database for database, table in referenced_views if table == first]
        return (
            f"`{databases[0]}.{first}`.{match[2]}"
            if len(databases) == 1 and (first, "") not in identifiers
            else match[0]
        )

    return SQL_TOKEN_PATTERN.sub(rewrite_identifier, statement)


@contextmanager
def _reject_unresolved_names() -> Iterator[None]:
    """Convert analysis errors to ``DisallowedStatementError``, hiding Spark's message as it may leak restricted names."""
    spark_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    suppress_filter = logging.Filter("nothing")
    spark_logger.addFilter(suppress_filter)
    try:
        yield
    except AnalysisException as error:
        details = error.getMessageParameters() or {}
        unresolved_names = (
            details[key]
            for key in ("relationName", "objectName", "routineName")
            if key in details
        )
        raise DisallowedStatementError(
            " ".join(
                [
                    "the query cannot be resolved:",
                    str(error.getCondition()),
                    *unresolved_names,
                ]
            )
        ) from None
    finally:
        spark_logger.removeFilter(suppress_filter)


def _find_external_sources(session: SparkSession, plan: Any) -> Iterator[str]:
    """Yield the analysed plan's node types, subqueries included, that read anything but the session's temporary views."""
    as_java = session._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stack = [plan]
    while stack:
        node = stack.pop()
        node_type = node.nodeName()
        children = list(as_java(node.children()))
        if node_type != "View":
            stack += [*children, *as_java(node.subqueries())]
            if not children and node_type not in ALLOWED_LEAF_NODES:
                yield node_type
        elif not node.isTempView() or node.desc().identifier().database().isDefined():
            yield node_type


def run_sandboxed_query(
    session: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single query against an isolated session's temporary views, binding ``:name`` parameters as values.

    Spark executes commands eagerly, so the statement must first parse under Spark's query-only grammar. Its
    sources are then validated on the analysed plan, after all identifiers are resolved and before any row is
    read. File paths, catalog tables, views registered by other code and calls to external code are all rejected.
    """
    statement = statement.rstrip("; \t\r\n")
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    # Variable substitution would let a statement expose the application's configuration and environment.
    session.conf.set("spark.sql.variable.substitute", "false")
    try:
        parsed_plan = (
            session._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        )
    except ParseException as error:
        raise DisallowedStatementError(
            f"only a single read-only query may be run: {error}"
        ) from None
    if "RelationTimeTravel" in parsed_plan.treeString():
        raise DisallowedStatementError(
            "time travel would run its subquery before that can be checked"
        )
    with _reject_unresolved_names():
        result = session.sql(statement, dict(parameters or {}))
    plan = result._jdf.queryExecution().analyzed()
    if any(_find_external_sources(session, plan)):
        raise DisallowedStatementError(
            "the query reads a table or view that is not on offer"
        )
    plan_json = plan.toJSON()
    for node_type, feature in SIDE_EFFECT_NODES.items():
        if f'.{node_type}","num-children"' in plan_json:
            raise DisallowedStatementError(
                f"{feature} may change data and is not allowed"
            )
    return result
