"""Per-document helpers for arbitrarily nested JSON, which Spark expressions cannot traverse.

They run in Python workers on Arrow batches; :mod:`pressmark.functions.documents` wraps them as
columns. Traversals use an explicit stack to avoid the recursion limit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc

from pressmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
TOKEN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"|\{\}|\[\]|[{}\[\],:]|[^"{}\[\],:]+|".*', re.DOTALL
)
CLOSING_BRACKETS = {"{": "}", "[": "]"}
EMPHASIS_MARKERS = {"bold": "**", "italic": "*"}
# Heading levels above this raise an error, because rendering them would use too much task memory.
MAX_LEVEL = 2**27
MAX_BATCH_BYTES = 2**18


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_scalar(token: str) -> Any:
    """Parse one token, replacing lone surrogates with question marks because UTF-8 cannot encode them."""
    value = json.loads(token, parse_constant=_reject_constant, parse_int=float)
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def _parse_iteratively(json_text: str) -> Any:
    """Parse JSON token by token, using a stack of open containers instead of recursion."""
    tokens = filter(
        None, (token.strip(" \t\r\n") for token in TOKEN.findall(json_text))
    )
    root: list = []
    stack, token = [root], next(tokens, "")
    while True:
        key = None
        if isinstance(stack[-1], dict):
            key, colon, token = _parse_scalar(token), next(tokens, ""), next(tokens, "")
            if not isinstance(key, str) or colon != ":":
                raise ValueError("a member needs a name")
        value = {} if token == "{" else [] if token == "[" else _parse_scalar(token)
        stack[-1].append(value) if key is None else stack[-1].update({key: value})
        closing_bracket, token = CLOSING_BRACKETS.get(token), next(tokens, "")
        if closing_bracket:
            stack.append(value)
            if token != closing_bracket:
                continue
        while len(stack) > 1 and token == ("}" if isinstance(stack[-1], dict) else "]"):
            stack.pop()
            token = next(tokens, "")
        if len(stack) == 1 and not token:
            return root[0]
        if len(stack) == 1 or token != ",":
            raise ValueError(f"unexpected {token!r}")
        token = next(tokens, "")


def _load(json_text: str) -> Any:
    """Parse JSON strictly, using the faster standard library parser where possible."""
    if not SURROGATE_ESCAPE.search(json_text):
        with suppress(RecursionError):
            return json.loads(
                json_text, parse_constant=_reject_constant, parse_int=float
            )
    return _parse_iteratively(json_text)


def split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split Arrow batches into slices that exceed ``MAX_BATCH_BYTES`` by at most one document.

    Spark sends thousands of documents per batch, and the parsed objects and results take many times the input size.
    """
    for batch in batches:
        start = size = 0
        for stop, length in enumerate(pc.binary_length(batch).to_pylist(), 1):
            size += length or 0
            if size >= MAX_BATCH_BYTES or stop == len(batch):
                yield batch[start:stop]
                start, size = stop, 0


def map_documents(
    convert: Callable[[Any], Any], json_texts: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Parse each JSON document and apply ``convert``, returning null for null or invalid input."""

    def parse_and_convert(json_text: str | None) -> Any:
        try:
            document = _load(json_text or "")
        except ValueError:
            return None
        return convert(document)

    return pa.array(
        map(parse_and_convert, json_texts.to_pylist()),
        result_type,
        size=len(json_texts),
    )


def _describe_leaf(value: Any) -> tuple[str, str | None, float | None]:
    if isinstance(value, str):
        return "string", value, None
    if isinstance(value, bool):
        return "boolean", str(value).lower(), None
    if isinstance(value, float):
        return "number", None, value
    return "null" if value is None else "object" if value == {} else "array", None, None


def leaves(document: Any) -> list[tuple]:
    """Return (JSON Pointer, type, text, number) for each scalar and each empty container."""
    results, stack = [], [("", document)]
    while stack:
        path, value = stack.pop()
        if value and isinstance(value, dict):
            stack += [
                (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", item)
                for key, item in value.items()
            ]
        elif value and isinstance(value, list):
            stack += [(f"{path}/{index}", item) for index, item in enumerate(value)]
        else:
            results.append((path, *_describe_leaf(value)))
    return results


def _get_string(block: dict, key: str) -> str:
    value = block.get(key)
    return value if isinstance(value, str) else ""


def _get_objects(block: dict, key: str) -> list[dict]:
    value = block.get(key)
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def addresses(document: Any) -> list[tuple[str, str]]:
    """Return (type, URL) for each object with a URL, read from ``src`` for images and ``url`` otherwise."""
    results, stack = [], [document]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            stack += value
        elif isinstance(value, dict):
            stack += value.values()
            if url := _get_string(
                value, "src" if value.get("type") == "image" else "url"
            ):
                results.append((_get_string(value, "type"), url))
    return results


def _texts(value: Any) -> Iterator[str]:
    """Yield the string values of all ``text`` keys, at any depth, in document order."""
    stack = [(None, value)]
    while stack:
        key, value = stack.pop()
        if isinstance(value, dict):
            stack += reversed(value.items())
        elif isinstance(value, list):
            stack += [(None, item) for item in reversed(value)]
        elif key == "text" and isinstance(value, str):
            yield value


def _render_span(span: dict) -> str:
    text = " ".join(_texts(span))
    if url := _get_string(span, "url"):
        return f"[{text}]({url})"
    marker = EMPHASIS_MARKERS.get(_get_string(span, "style"), "") if text else ""
    return marker + text + marker


def _render_members(
    block: dict, key: str, render_array: Callable[[list], str]
) -> Iterator[str]:
    """Yield the text of each block member in order, using ``render_array`` for the array under ``key``."""
    for name, value in block.items():
        yield (
            render_array(value)
            if name == key and isinstance(value, list)
            else " ".join(_texts({name: value}))
        )


def _render_spans(spans: list) -> str:
    return "".join(
        _render_span(span if isinstance(span, dict) else {"inside": span})
        for span in spans
    )


def _render_items(items: list) -> str:
    """Flatten nested items depth-first into a markdown list with one line per item."""
    lines, stack = [], items[::-1]
    while stack:
        item = stack.pop()
        if isinstance(item, dict) and isinstance(item.get("items"), list):
            stack += reversed(item["items"])
            item = item | {"items": None}
        if texts := list(_texts(item)):
            lines.append("- " + " ".join(texts))
    return "\n".join(lines)


def _render_block(block: dict) -> str:
    block_type = block.get("type")
    if block_type == "text":
        return " ".join(filter(None, _render_members(block, "spans", _render_spans)))
    if block_type == "list":
        return "\n".join(filter(None, _render_members(block, "items", _render_items)))
    text = " ".join(_texts(block))
    if block_type == "heading" and text.strip():
        level = block["level"] if isinstance(block.get("level"), float) else 1
        if level > MAX_LEVEL:
            raise OverflowError(f"a heading of level {level:g} is too large to write")
        return "#" * int(max(level, 1)) + " " + text
    if block_type == "image" and (
        _get_string(block, "src") or _get_string(block, "alt")
    ):
        return f"![{_get_string(block, 'alt')}]({_get_string(block, 'src')})\n{text}".rstrip(
            "\n"
        )
    if block_type == "chart":
        return f"{_get_string(block, 'url')}\n{text}".strip("\n")
    return text


def markdown(document: Any) -> str | None:
    """Render a document's body blocks as markdown, or return None if it has no body array."""
    if not isinstance(document, dict) or not isinstance(document.get("body"), list):
        return None
    parts = []
    stack = _get_objects(document, "body")[::-1]
    while stack:
        block = stack.pop()
        if block.get("type") == "section":
            stack += reversed(_get_objects(block, "blocks"))
            block = block | {"blocks": None}
        parts.append(_render_block(block))
    return "\n\n".join(part for part in parts if part.strip())


def indent(compact_json: str, width: int) -> str:
    """Pretty-print compact JSON with one member or element per line, preserving literals verbatim."""
    parts, depth = [], 0
    for token in TOKEN.findall(compact_json):
        if token in ("}", "]"):
            depth -= width
            parts.append("\n" + " " * depth + token)
        elif token in ("{", "[", ","):
            depth += 0 if token == "," else width
            parts.append(token + "\n" + " " * depth)
        else:
            parts.append(": " if token == ":" else token)
    return "".join(parts)
