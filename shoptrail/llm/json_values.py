"""Strict parsing, canonical serialization and schema validation of JSON values."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each type-specific JSON Schema keyword to the type it applies to and its validator.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def read_object(text: str) -> dict | None:
    """Parse a JSON object, normalizing 1.0 to 1. Return None unless it is a serializable object."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def canonical(value) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def require_supported_schema(schema: Schema) -> None:
    """Raise `ValueError` for schema keywords that `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unknown := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"unsupported schema keywords: {sorted(unknown)}")
    nested = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        require_supported_schema(subschema)


def iter_violations(value, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and failing keyword of each JSON Schema violation in `value`."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: not allowed"
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if type(types) is str else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if all(
        any(iter_violations(value, subschema))
        for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path}: anyOf"
    for keyword, (json_type, is_valid) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from iter_violations(
                item, properties.get(name, additional), f"{path}.{name}"
            )
