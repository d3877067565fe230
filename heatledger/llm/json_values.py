"""Strict JSON parsing, schema validation and canonical serialisation for tool call arguments."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import chain, repeat
from typing import Any
from urllib.parse import unquote

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema bound keyword to the type it applies to and the comparison for the value or its length.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SUBSCHEMA_LIST_KEYWORDS = ("prefixItems", "allOf", "anyOf", "oneOf")
_SUBSCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_CONSTRAINT_KEYWORDS = (
    "$ref",
    "type",
    "enum",
    "const",
    "pattern",
    "uniqueItems",
    "required",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "deprecated",
    "format",
)
_SUPPORTED_KEYWORDS = {
    *_BOUND_KEYWORDS,
    *_SUBSCHEMA_KEYWORDS,
    *_SUBSCHEMA_LIST_KEYWORDS,
    *_SUBSCHEMA_MAP_KEYWORDS,
    *_CONSTRAINT_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
}


def parse(text: str) -> Any:
    """Parse JSON, reading whole numbers as integers. Duplicate keys and out-of-range numbers raise ``ValueError``."""

    def parse_number(literal: str) -> int | float:
        if not math.isfinite(value := float(literal)):
            raise ValueError(f"{literal} is no JSON number")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return members

    return json.loads(
        text,
        parse_float=parse_number,
        parse_constant=parse_number,
        object_pairs_hook=reject_duplicate_keys,
    )


def to_canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping.

    An unpaired surrogate raises ``ValueError`` because it cannot be encoded as UTF-8.
    """
    return (
        json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        .encode()
        .decode()
    )


def check_schema(root: Schema) -> None:
    """Reject a schema that :func:`iter_violations` would only partially enforce or would fail on mid-job."""
    stack, visited_refs = [root], set()
    while stack:
        if isinstance(schema := stack.pop(), bool):
            continue
        if not isinstance(schema, Mapping):
            raise ValueError(f"{schema!r} is no schema")
        if unknown := schema.keys() - _SUPPORTED_KEYWORDS:
            raise ValueError(
                f"unsupported schema keywords: {', '.join(sorted(unknown))}"
            )
        if unknown := set(_as_list(schema.get("type", []))) - _TYPES.keys():
            raise ValueError(f"unknown types: {', '.join(sorted(unknown))}")
        try:
            re.compile(schema.get("pattern", ""))
        except re.error as error:
            raise ValueError(f"unusable pattern {schema['pattern']}") from error
        if "$ref" in schema and schema["$ref"] not in visited_refs:
            visited_refs.add(schema["$ref"])
            stack.append(_resolve_ref(root, schema["$ref"]))
        stack += [
            schema[keyword] for keyword in _SUBSCHEMA_KEYWORDS if keyword in schema
        ]
        stack += [
            subschema
            for keyword in _SUBSCHEMA_LIST_KEYWORDS
            for subschema in schema.get(keyword, ())
        ]
        stack += [
            subschema
            for keyword in _SUBSCHEMA_MAP_KEYWORDS
            for subschema in schema.get(keyword, {}).values()
        ]


def iter_violations(value: Any, schema: Schema) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding the path and keyword of each violation."""
    return _iter_violations(value, schema, schema, "$")


def _iter_violations(
    value: Any, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} not allowed",)
        return
    yield from (
        f"{path} {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_constraint(value, keyword, constraint, root)
    )
    if "$ref" in schema:
        yield from _iter_violations(
            value, _resolve_ref(root, schema["$ref"]), root, path
        )
    for subschema in schema.get("allOf", ()):
        yield from _iter_violations(value, subschema, root, path)
    if isinstance(value, list):
        item_schemas = chain(
            schema.get("prefixItems", ()), repeat(schema.get("items", True))
        )
        for index, (item, subschema) in enumerate(zip(value, item_schemas)):
            yield from _iter_violations(item, subschema, root, f"{path}[{index}]")
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, item in sorted(value.items()):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(item, subschema, root, f"{path}.{name}")


def _satisfies_constraint(
    value: Any, keyword: str, constraint: Any, root: Schema
) -> bool:
    def matches_schema(subschema: Schema) -> bool:
        return not any(_iter_violations(value, subschema, root, "$"))

    if keyword in _BOUND_KEYWORDS:
        json_type, compare = _BOUND_KEYWORDS[keyword]
        return type(value) not in _TYPES[json_type] or compare(
            value if json_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            return any(
                type(value) in _TYPES[json_type] for json_type in _as_list(constraint)
            )
        case "enum" | "const":
            return to_canonical_json(value) in map(
                to_canonical_json, constraint if keyword == "enum" else [constraint]
            )
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
        case "uniqueItems":
            return not (constraint and isinstance(value, list)) or len(
                set(map(to_canonical_json, value))
            ) == len(value)
        case "anyOf":
            return any(map(matches_schema, constraint))
        case "oneOf":
            return sum(map(matches_schema, constraint)) == 1
        case "not":
            return not matches_schema(constraint)
    return True


def _as_list(types: str | list[str]) -> list[str]:
    return [types] if isinstance(types, str) else types


def _resolve_ref(root: Schema, reference: str) -> Schema:
    """Resolve a JSON pointer such as ``#/$defs/place`` within the root schema. External references are unsupported."""
    document, *tokens = unquote(reference).split("/")
    if document != "#":
        raise ValueError(f"{reference} is no pointer into the schema")
    node = root
    try:
        for token in tokens:
            node = node[
                (
                    int(token)
                    if isinstance(node, list)
                    else token.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError(f"{reference} points at nothing") from error
    return node
