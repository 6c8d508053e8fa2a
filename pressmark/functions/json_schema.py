"""Compile a JSON Schema (draft 2020-12) to SQL predicates on values from :mod:`pressmark.functions.json_text`.

Each subschema yields assertions on the value itself (``tests``) and checks that apply other subschemas to the value
or its members (``referrals``). Any other keyword is rejected unless it is an annotation.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from decimal import Decimal
from typing import Any, NamedTuple
from urllib.parse import unquote

from pressmark.errors import InvalidSchemaError
from pressmark.functions import json_text
from pressmark.functions.json_text import literal

Location = tuple[str, ...]

TYPES = ("string", "number", "integer", "boolean", "null", "array", "object")
ANNOTATION_KEYWORDS = {
    "$comment",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
    "examples",
    "deprecated",
}
ANNOTATION_KEYWORDS |= {"readOnly", "writeOnly"}
DIALECT = "draft/2020-12/schema"
BOUND_OPERATORS = {
    "minimum": ">=",
    "maximum": "<=",
    "exclusiveMinimum": ">",
    "exclusiveMaximum": "<",
}
SIZE_CONSTRAINTS = {
    f"{prefix}{suffix}": (json_type, operator)
    for suffix, json_type in (
        ("Length", "string"),
        ("Items", "array"),
        ("Properties", "object"),
    )
    for prefix, operator in (("min", ">="), ("max", "<="))
}
DECIMAL_DIGITS = 38


def _is_number(setting: Any) -> bool:
    return type(setting) is int or (type(setting) is float and math.isfinite(setting))


def _is_list(setting: Any, of: type = object) -> bool:
    return isinstance(setting, (list, tuple)) and all(
        isinstance(element, of) for element in setting
    )


def _as_list(setting: Any) -> list:
    return list(setting) if _is_list(setting) else [setting]


# Supported keywords, each mapped to a validator for its value. Subschemas are validated lazily.
SETTINGS: dict[str, Callable[[Any], bool]] = {
    "type": lambda setting: all(name in TYPES for name in _as_list(setting)),
    "required": lambda setting: _is_list(setting, str),
    "dependentRequired": lambda x: isinstance(x, Mapping)
    and all(_is_list(names, str) for names in x.values()),
    "multipleOf": lambda setting: _is_number(setting) and setting > 0,
    "uniqueItems": lambda setting: isinstance(setting, bool),
    "pattern": lambda setting: isinstance(setting, str),
    "$ref": lambda setting: isinstance(setting, str)
    and (setting + "/").startswith("#/"),
    **dict.fromkeys(BOUND_OPERATORS, _is_number),
    **dict.fromkeys(
        (*SIZE_CONSTRAINTS, "minContains", "maxContains"),
        lambda setting: _is_number(setting) and setting >= 0,
    ),
    **dict.fromkeys(("enum", "allOf", "anyOf", "oneOf", "prefixItems"), _is_list),
    **dict.fromkeys(
        ("properties", "patternProperties", "dependentSchemas"),
        lambda x: isinstance(x, Mapping),
    ),
    **dict.fromkeys(
        ("const", "items", "contains", "additionalProperties", "propertyNames"),
        lambda _: True,
    ),
    **dict.fromkeys(("not", "if", "then", "else"), lambda _: True),
}


class ValueSql(NamedTuple):
    """SQL expressions for a JSON value's raw text and its members."""

    text: str
    members: str

    def is_a(self, json_type: str) -> str:
        if json_type != "integer":
            return f"({json_text.json_type(self.text)} = '{json_type}')"
        has_no_fraction = rf"{self.text} RLIKE r'^[^.]++\.?0*$'"
        is_integer = f"IF({self.text} RLIKE '[eE]', rint({self.number}) = {self.number}, {has_no_fraction})"
        return f"({self.is_a('number')} AND {is_integer})"

    @property
    def number(self) -> str:
        return f"try_cast({self.text} AS DOUBLE)"

    def compares(self, operator: str, limit: float) -> str:
        """Compare as doubles, falling back to 38-digit decimals when the doubles are equal."""
        scale = max(0, DECIMAL_DIGITS - 2 - max(0, Decimal(repr(limit)).adjusted()))
        decimals = (
            f"try_cast({expr} AS DECIMAL({DECIMAL_DIGITS}, {scale}))"
            for expr in (self.text, f"'{limit!r}'")
        )
        tiebreaker = f"IF({self.number} = double('{limit!r}'), {f' {operator} '.join(decimals)}, NULL)"
        return f"coalesce({tiebreaker}, {self.number} {operator} double('{limit!r}'), false)"

    def is_multiple(self, divisor: float) -> str:
        scale = min(DECIMAL_DIGITS, max(0, -Decimal(repr(divisor)).as_tuple().exponent))
        value, modulus = (
            f"try_cast({expr} AS DECIMAL({DECIMAL_DIGITS}, {scale}))"
            for expr in (self.text, f"'{divisor!r}'")
        )
        decimal_check = (
            f"double({value}) = {self.number} AND try_mod({value}, {modulus}) = 0"
        )
        return f"coalesce({decimal_check}, {self.number} % double('{divisor!r}') = 0)"

    def equals(self, constant: Any) -> str:
        if _is_number(constant):
            return self.compares("=", constant)
        if isinstance(constant, str):
            return f"({self.is_a('string')} AND {json_text.decode_string(self.text)} = {literal(constant)})"
        return f"({_canonicalize(self.text)} = {_canonicalize(literal(json.dumps(constant)))})"

    def has(self, key: str) -> str:
        return f"({self.is_a('object')} AND array_contains({self.members}.key, {literal(key)}))"


class Test(NamedTuple):
    """An assertion on a JSON value. If ``member`` is set, a failure is reported at that missing property."""

    keyword: str
    passes: str
    member: str | None = None


class SubschemaCheck(NamedTuple):
    """A subschema applied conditionally to the value or, with ``for_members``, to each matching ``member``."""

    keyword: str
    target: Location
    condition: str = "true"
    for_members: bool = False


def _canonicalize(text: str) -> str:
    """Canonicalize JSON for equality checks by sorting keys and normalizing strings and numbers."""
    normalized = f"coalesce(to_json(try_parse_json({text})), {text})"
    return rf"regexp_replace({normalized}, r'({json_text.STRING})|\s++|\.0(?![0-9E])', '$1')"


def _join_conditions(operator: str, conditions: Iterable[str]) -> str:
    return (
        "("
        + (
            f" {operator} ".join(f"({condition})" for condition in conditions)
            or str(operator == "AND")
        )
        + ")"
    )


class Schema:
    """A JSON Schema document. ``$ref`` may point anywhere within it; ``ignored`` keywords are treated as annotations.

    Patterns use Java regex syntax. A subschema may reference itself through a member, except under keywords that need
    a single boolean result for the whole value: anyOf, oneOf, not, if, contains and propertyNames.
    """

    def __init__(self, document: Mapping | bool, ignored: Collection[str] = ()):
        self._document = document
        self._ignored = {*ANNOTATION_KEYWORDS, *ignored}
        if isinstance(document, Mapping) and not str(
            document.get("$schema", DIALECT)
        ).rstrip("#").endswith(DIALECT):
            raise InvalidSchemaError(
                f"{document['$schema']} is another dialect than draft 2020-12"
            )

    def part(self, location: Location) -> Mapping | bool:
        schema, pointer = self._document, "#" + "".join(
            f"/{segment}" for segment in location
        )
        for segment in location:
            children = (
                {str(index): child for index, child in enumerate(schema)}
                if _is_list(schema)
                else schema
            )
            schema = children.get(segment) if isinstance(children, Mapping) else None
        if isinstance(schema, bool):
            return schema and {}
        if not isinstance(schema, Mapping):
            raise InvalidSchemaError(f"there is no schema at {pointer}")
        ignored = self._ignored if location else {*self._ignored, "$schema", "$id"}
        for keyword in schema.keys() - ignored:
            if keyword not in SETTINGS or not SETTINGS[keyword](schema[keyword]):
                raise InvalidSchemaError(
                    f"{keyword}: {json.dumps(schema[keyword])} at {pointer} cannot be checked"
                )
        return {
            keyword: setting
            for keyword, setting in schema.items()
            if keyword not in ignored
        }

    def tests(
        self, location: Location, value: ValueSql, ancestors: tuple[Location, ...] = ()
    ) -> Iterator[Test]:
        if (schema := self.part(location)) is False:
            yield Test("false", "false")
            return
        for keyword, setting in schema.items():
            if keyword in ("required", "dependentRequired"):
                for trigger, names in (
                    {None: setting} if keyword == "required" else setting
                ).items():
                    applies = (
                        value.is_a("object") if trigger is None else value.has(trigger)
                    )
                    yield from (
                        Test(keyword, f"NOT {applies} OR {value.has(name)}", name)
                        for name in names
                    )
            elif constraint := self._test(location, keyword, value, ancestors):
                json_type, predicate = constraint
                yield Test(
                    keyword,
                    (
                        f"IF({value.is_a(json_type)}, {predicate}, true)"
                        if json_type
                        else predicate
                    ),
                )

    def _test(
        self, location: Location, keyword: str, value: ValueSql, ancestors: tuple
    ) -> tuple[str | None, str] | None:
        """Return the JSON type a keyword applies to (``None`` for all types) and its SQL predicate."""
        schema = self.part(location)
        setting = schema[keyword]

        def matches_subschema(text: str, *segments: Any) -> str:
            return self.holds((*location, *map(str, segments)), text, ancestors)

        if keyword in BOUND_OPERATORS:
            return "number", value.compares(BOUND_OPERATORS[keyword], setting)
        if keyword in SIZE_CONSTRAINTS:
            json_type, operator = SIZE_CONSTRAINTS[keyword]
            size = (
                f"length({json_text.decode_string(value.text)})"
                if json_type == "string"
                else f"size({value.members})"
            )
            return json_type, f"{size} {operator} {setting}"
        match keyword:
            case "type":
                return None, _join_conditions("OR", map(value.is_a, _as_list(setting)))
            case "enum" | "const":
                return None, _join_conditions(
                    "OR", map(value.equals, setting if keyword == "enum" else [setting])
                )
            case "multipleOf":
                return "number", value.is_multiple(setting)
            case "pattern":
                return (
                    "string",
                    f"{json_text.decode_string(value.text)} RLIKE {literal(setting)}",
                )
            case "uniqueItems" if setting:
                canonical_items = f"transform({value.members}, member -> {_canonicalize('member.value')})"
                return (
                    "array",
                    f"size(array_distinct({canonical_items})) = size({value.members})",
                )
            case "anyOf" | "oneOf":
                match_count = " + ".join(
                    f"int({matches_subschema(value.text, keyword, i)})"
                    for i in range(len(setting))
                )
                return (
                    None,
                    f"{match_count or 0} {'>=' if keyword == 'anyOf' else '='} 1",
                )
            case "not":
                return None, f"NOT {matches_subschema(value.text, keyword)}"
            case "propertyNames":
                name = "regexp_extract(to_json(array(member.key)), '(?s).(.*).')"
                return (
                    "object",
                    f"forall({value.members}, member -> {matches_subschema(name, keyword)})",
                )
            case "contains" | "minContains" | "maxContains" if "contains" in schema:
                count = f"size(filter({value.members}, member -> {matches_subschema('member.value', 'contains')}))"
                limit = (
                    min(1, schema.get("minContains", 1))
                    if keyword == "contains"
                    else setting
                )
                return (
                    "array",
                    f"{count} {'<=' if keyword == 'maxContains' else '>='} {limit}",
                )
        return None

    def referrals(
        self, location: Location, value: ValueSql, ancestors: tuple[Location, ...] = ()
    ) -> Iterator[SubschemaCheck]:
        schema = self.part(location) or {}
        if "$ref" in schema:
            segments = unquote(schema["$ref"]).split("/")[1:]
            yield SubschemaCheck(
                "$ref",
                tuple(
                    segment.replace("~1", "/").replace("~0", "~")
                    for segment in segments
                ),
            )
        for index in range(len(schema.get("allOf", ()))):
            yield SubschemaCheck("allOf", (*location, "allOf", str(index)))
        for key in schema.get("dependentSchemas", ()):
            yield SubschemaCheck(
                "dependentSchemas", (*location, "dependentSchemas", key), value.has(key)
            )
        for keyword, negation in (("then", ""), ("else", "NOT ")):
            if keyword in schema and "if" in schema:
                yield SubschemaCheck(
                    keyword,
                    (*location, keyword),
                    negation + self.holds((*location, "if"), value.text, ancestors),
                )

        properties = {
            ("properties", key): f"member.key = {literal(key)}"
            for key in schema.get("properties", ())
        }
        properties |= {
            ("patternProperties", p): f"member.key RLIKE {literal(p)}"
            for p in schema.get("patternProperties", ())
        }
        prefix_items = {
            ("prefixItems", str(i)): f"member.key = '{i}'"
            for i in range(len(schema.get("prefixItems", ())))
        }
        conditions_by_type = {
            "object": properties
            | {
                (
                    "additionalProperties",
                ): f"NOT {_join_conditions('OR', properties.values())}"
            },
            "array": prefix_items
            | {("items",): f"try_cast(member.key AS INT) >= {len(prefix_items)}"},
        }
        for json_type, conditions in conditions_by_type.items():
            for segments, condition in conditions.items():
                if segments[0] in schema:
                    yield SubschemaCheck(
                        segments[0],
                        (*location, *segments),
                        f"{condition} AND {value.is_a(json_type)}",
                        True,
                    )

    def holds(
        self, location: Location, text: str, ancestors: tuple[Location, ...] = ()
    ) -> str:
        """Build one SQL predicate that validates a value against a subschema and all subschemas it references."""
        if location in ancestors:
            raise InvalidSchemaError(
                f"#/{'/'.join(location)} refers to itself where a verdict on the whole value is needed"
            )
        ancestors, value = (*ancestors, location), ValueSql(
            "inner_text", "inner_members"
        )
        conditions = [test.passes for test in self.tests(location, value, ancestors)]
        for _, target, condition, for_members in self.referrals(
            location, value, ancestors
        ):
            check = f"IF({condition}, {self.holds(target, 'member.value' if for_members else value.text, ancestors)}, true)"
            conditions.append(
                f"forall({value.members}, member -> {check}) IS NOT FALSE"
                if for_members
                else check
            )
        predicate = _join_conditions("AND", conditions)
        if value.members in predicate:
            predicate = json_text.bind(
                value.members, json_text.members(value.text), predicate
            )
        return json_text.bind(value.text, text, predicate)
