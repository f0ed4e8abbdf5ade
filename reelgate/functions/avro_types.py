"""Parses registered Avro schemas into type trees."""

import json
import sys
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRIMITIVE_TYPES = (
    "null",
    "boolean",
    "int",
    "long",
    "float",
    "double",
    "bytes",
    "string",
)
_NAMED_TYPES = ("record", "enum", "fixed")


@dataclass(eq=False)
class AvroType:
    """An Avro type reduced to what determines its encoding. All references to a named type share one instance.

    :param names: a record's field names or an enum's symbols.
    :param parts: the types of a record's fields, of a union's branches, or of the values in an array or map.
    :param size: the size of a fixed type, in bytes.
    """

    kind: str
    names: list[str] = field(default_factory=list)
    parts: list["AvroType"] = field(default_factory=list)
    size: int = 0


def record_type(schema_text: str) -> AvroType | None:
    """Parse a record schema. Return None if the schema is invalid or does not describe a record."""
    named_types: dict[str, AvroType] = {}
    try:
        root = _parse_type(json.loads(schema_text), "", named_types)
        # Raises if a record contains itself with no union, array or map to terminate the recursion.
        TopologicalSorter({node: node.parts for node in named_types.values()}).prepare()
    except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
        return None
    return root if root.kind == "record" else None


def _parse_type(
    schema: str | list | dict, namespace: str, named_types: dict[str, AvroType]
) -> AvroType:
    if isinstance(schema, str):
        if schema in _PRIMITIVE_TYPES:
            return AvroType(schema)
        return (
            named_types[schema]
            if "." in schema
            else named_types.get(f"{namespace}.{schema}") or named_types[f".{schema}"]
        )
    if isinstance(schema, list):
        branches = [_parse_type(branch, namespace, named_types) for branch in schema]
        _check_unique(
            [
                "union",
                *(
                    branch if branch.kind in _NAMED_TYPES else branch.kind
                    for branch in branches
                ),
            ]
        )
        return AvroType("union", parts=branches)
    kind = schema["type"]
    if kind in ("array", "map"):
        return AvroType(
            kind,
            parts=[
                _parse_type(
                    schema["items" if kind == "array" else "values"],
                    namespace,
                    named_types,
                )
            ],
        )
    if kind not in _NAMED_TYPES:
        return _parse_type(kind, namespace, named_types)

    name = (
        schema["name"]
        if "." in schema["name"]
        else f"{schema.get('namespace', namespace) or ''}.{schema['name']}"
    )
    _check_unique([*named_types, name])
    node = named_types[name] = AvroType(kind)
    if kind == "record":
        node.names = [field_def["name"] for field_def in schema["fields"]]
        node.parts = [
            _parse_type(field_def["type"], name.rpartition(".")[0], named_types)
            for field_def in schema["fields"]
        ]
    elif kind == "enum":
        node.names = list(schema["symbols"])
    else:
        node.size = schema["size"]
    if (
        type(node.size) is not int
        or not 0 <= node.size < 2**31
        or any(type(member) is not str for member in node.names)
    ):
        raise ValueError(f"{name} has a size or a name that is none")
    _check_unique(node.names)
    return node


def _check_unique(values: list) -> None:
    if len(set(values)) < len(values):
        raise ValueError("a name or a branch is repeated")
