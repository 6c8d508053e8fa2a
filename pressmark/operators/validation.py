"""Validate a JSON column against a JSON Schema, inside the JVM.

Each document is exploded one level at a time into (path, part, value) rows, where ``part`` identifies the subschema
that the value must still be validated against. Each step replaces these rows with their violations and the rows of the
next level. No step shuffles, and values that the schema does not constrain are never expanded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from graphlib import CycleError, TopologicalSorter
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr, inline, struct

from pressmark.errors import InvalidSchemaError
from pressmark.functions import json_text
from pressmark.functions.columns import evaluate_once, quoted
from pressmark.functions.json_schema import Location, SubschemaCheck, Schema, ValueSql
from pressmark.functions.json_text import literal
from pressmark.operators.joins import union_by_name
from pressmark.scratch import materialize_with_metrics

# Materialize and count pending rows after this many steps: with a recursive schema, only the data bounds the depth.
STEPS_PER_PASS = 8
VALUE = ValueSql("value", "members")


def _row_struct_sql(
    path: str, keyword: str = "NULL", part: int | str = "NULL", value: str = "NULL"
) -> str:
    return f"({path} AS path, string({keyword}) AS keyword, int({part}) AS part, string({value}) AS value)"


def _member_path(key: str) -> str:
    return f"path || '/' || replace(replace({key}, '~', '~0'), '/', '~1')"


class _ValidationSteps:
    """Assigns an id to each subschema reachable from the root and compiles the SQL for its validation step."""

    def __init__(self, schema: Schema):
        self._schema = schema
        self._referrals: dict[Location, list[SubschemaCheck]] = {}
        stack: list[Location] = [()]
        while stack:
            if (location := stack.pop()) not in self._referrals:
                self._referrals[location] = list(schema.referrals(location, VALUE))
                stack += [check.target for check in self._referrals[location]]
        same_value_refs = {
            source: [check.target for check in checks if not check.for_members]
            for source, checks in self._referrals.items()
        }
        try:
            TopologicalSorter(same_value_refs).prepare()
        except CycleError:
            raise InvalidSchemaError(
                "the schema refers to itself without descending into the value"
            ) from None
        self._numbers = dict(zip(self._referrals, count()))
        self._outcomes = {
            location: self._outcome(location) for location in self._referrals
        }

    def _referred(self, check: SubschemaCheck) -> str:
        path, value = (
            (_member_path("member.key"), "member.value")
            if check.for_members
            else ("path", "value")
        )
        if self._schema.part(check.target) is False:
            return f"IF({check.condition}, {_row_struct_sql(path, literal(check.keyword))}, NULL)"
        return f"IF({check.condition}, {_row_struct_sql(path, part=self._numbers[check.target], value=value)}, NULL)"

    def _outcome(self, location: Location) -> str:
        value_exprs = [
            self._referred(check)
            for check in self._referrals[location]
            if not check.for_members
        ]
        for keyword, condition, member in self._schema.tests(location, VALUE):
            path = "path" if member is None else _member_path(literal(member))
            value_exprs.append(
                f"IF({condition}, NULL, {_row_struct_sql(path, literal(keyword))})"
            )
        rows_sql = f"array({', '.join(value_exprs)})"
        if member_exprs := [
            self._referred(check)
            for check in self._referrals[location]
            if check.for_members
        ]:
            rows_sql += f" || coalesce(flatten(transform(members, member -> array({', '.join(member_exprs)}))), array())"
        return rows_sql

    def after(self, locations: Iterable[Location]) -> set[Location]:
        targets = {
            check.target
            for location in locations
            for check in self._referrals[location]
        }
        return {target for target in targets if self._schema.part(target) is not False}

    def take(self, rows: DataFrame, locations: Iterable[Location]) -> DataFrame:
        """Run one validation step for rows at the given subschema locations. Existing violations pass through."""
        sql_by_id = {
            self._numbers[location]: self._outcomes[location]
            for location in sorted(locations)
        }
        if ids_to_expand := [
            str(subschema_id)
            for subschema_id, sql in sql_by_id.items()
            if VALUE.members in sql
        ]:
            members_sql = f"IF(part IN ({', '.join(ids_to_expand)}), {json_text.members(VALUE.text)}, NULL)"
            rows = rows.withColumn(VALUE.members, evaluate_once(expr(members_sql)))
        cases = " ".join(
            f"WHEN {subschema_id} THEN {sql}" for subschema_id, sql in sql_by_id.items()
        )
        next_rows = expr(
            f"CASE part {cases} ELSE array({_row_struct_sql('path', 'keyword')}) END"
        )
        return rows.select("row_key", inline(array_compact(next_rows)))


def schema_violations(
    rows: DataFrame, keys: Sequence[str], column: str, schema: Schema
) -> DataFrame:
    """Return the ``keys`` columns, ``path`` and ``keyword`` for each distinct schema violation in a JSON column.

    The path is the JSON Pointer of the invalid value or missing member. A disallowed value is reported under the
    keyword that forbids it, such as additionalProperties. Failures nested in anyOf, oneOf, not or contains are not
    reported. A null or malformed document fails only ``json``. The whole schema is checked before any row is read.
    """
    steps = _ValidationSteps(schema)
    locations = {()}
    violations = []
    key = struct(*map(quoted, keys)).alias("row_key")
    documents = rows.select(key, col(quoted(column)).alias("text"))
    pending = documents.select(
        "row_key", evaluate_once(expr(json_text.root("text"))).alias("value")
    ).selectExpr(
        "*",
        "'' AS path",
        "IF(value IS NULL, 'json', NULL) AS keyword",
        "IF(value IS NULL, NULL, 0) AS part",
    )
    for step_number in count(1):
        pending = steps.take(pending, locations)
        locations = steps.after(locations)
        if locations and step_number % STEPS_PER_PASS == 0:
            materialized, metrics = materialize_with_metrics(
                pending, values=F.count("part")
            )
            violations.append(materialized.where("part IS NULL"))
            pending = materialized.where("part IS NOT NULL")
            locations = locations if metrics["values"] else set()
        if not locations:
            break
    return (
        union_by_name([*violations, pending])
        .select("row_key.*", "path", "keyword")
        .distinct()
    )
