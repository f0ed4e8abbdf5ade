"""Decodes one string field and one integer field from Avro bodies with different writer schemas.

Spark's ``from_avro`` takes one writer schema for a whole column and needs an extra package. Instead,
each schema is reduced to a compact *layout*, which is joined to the records. All bodies in an Arrow
batch that share a layout are then decoded together, field by field, with vectorised operations.
"""

import json
import sys
from collections.abc import Iterator
from graphlib import TopologicalSorter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIXED_BYTE_WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_VARINT_BITS = {"int": 32, "long": 64}
_PRIMITIVE_TYPES = {*_FIXED_BYTE_WIDTHS, *_VARINT_BITS, "string", "bytes"}

# Record name -> (string field, integer field, allowed types of the integer field). None means it may be absent.
_EXPECTED_FIELDS = {
    "Movie": (
        "title",
        "rating",
        [None, "int", ["union", "null", "int"], ["union", "int", "null"]],
    ),
    "Rating": ("movieId", "score", ["int"]),
}


def parse_schema_layout(record_name: Column, schema_text: Column) -> Column:
    """Return a registered schema's layout, or null if it is invalid or incompatible with a movie or rating."""

    @arrow_udf("string")
    def layouts(record_names: pa.Array, schema_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_layout, record_names.to_pylist(), schema_texts.to_pylist()),
            pa.string(),
        )

    return layouts(record_name, schema_text)


def decode_body_fields(body: Column, layout: Column) -> Column:
    """Decode a body into an ``intact`` flag, the string's 1-based byte offset and size, and the integer ``number``."""
    decode_udf = arrow_udf(
        _decode_bodies, "intact boolean, text_start int, text_size int, number int"
    )
    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and decode each body twice.
    return decode_udf.asNondeterministic()(body, layout)


def _layout(record_name: str, schema_text: str) -> str | None:
    named_types: dict[str, list] = {}
    try:
        text_field, number_field, number_types = _EXPECTED_FIELDS[record_name]
        schema = json.loads(schema_text)
        root = _simplify_schema(schema, named_types)[1]
        field_names = [field["name"] for field in schema["fields"]]
        kind, *fields = named_types[root]
        field_types = dict(zip(field_names, fields, strict=True))
        _check_unbounded_recursion(named_types)
    except (ValueError, LookupError, TypeError, AttributeError, RecursionError):
        return None
    if kind != "record" or len(field_types) < len(field_names):
        return None
    if (
        field_types.get(text_field) != "string"
        or field_types.get(number_field) not in number_types
    ):
        return None
    selected_indices = [
        index
        for index, name in enumerate(field_names)
        if name in (text_field, number_field)
    ]
    return json.dumps([root, selected_indices, named_types], separators=(",", ":"))


def _check_unbounded_recursion(named_types: dict[str, list]) -> None:
    """Raise ``ValueError`` if a record contains itself with no union, array or map to terminate the recursion."""
    sorter = TopologicalSorter()
    for name, parts in named_types.items():
        sorter.add(
            name,
            *(
                part[1]
                for part in parts
                if isinstance(part, list) and part[0] == "named"
            ),
        )
    sorter.prepare()


def _simplify_schema(
    schema: str | list | dict, named_types: dict[str, list]
) -> str | list:
    """Reduce a schema to what determines its encoding. Named types, which may be recursive, go in ``named_types``."""
    if isinstance(schema, list):
        return ["union", *(_simplify_schema(branch, named_types) for branch in schema)]
    if isinstance(schema, str):
        name = schema.rpartition(".")[2]
        if schema not in _PRIMITIVE_TYPES and name not in named_types:
            raise ValueError(f"undefined type {schema}")
        return schema if schema in _PRIMITIVE_TYPES else ["named", name]
    kind = schema["type"]
    if kind == "array":
        return ["blocks", _simplify_schema(schema["items"], named_types)]
    if kind == "map":
        return [
            "blocks",
            ["record", "string", _simplify_schema(schema["values"], named_types)],
        ]
    if kind not in ("record", "enum", "fixed"):
        return _simplify_schema(kind, named_types)
    name = schema["name"].rpartition(".")[2]
    parts = named_types[name] = [kind]
    if kind == "record":
        parts.extend(
            [_simplify_schema(field["type"], named_types) for field in schema["fields"]]
        )
    else:
        parts.append(len(schema["symbols"]) if kind == "enum" else int(schema["size"]))
    return ["named", name]


def _decode_bodies(bodies: pa.Array, layouts: pa.Array) -> pa.Array:
    cursor = BatchCursor(bodies)
    encoded_layouts = layouts.dictionary_encode()
    layout_ids = encoded_layouts.indices.fill_null(-1).to_numpy()
    cursor.intact &= layout_ids >= 0
    for layout_id, layout in enumerate(encoded_layouts.dictionary.to_pylist()):
        root, selected_indices, named_types = json.loads(layout)
        rows = np.flatnonzero(layout_ids == layout_id)
        for index, field in enumerate(named_types[root][1:]):
            cursor.read(field, rows, named_types, keep=index in selected_indices)
    return pa.StructArray.from_arrays(
        [
            cursor.intact,
            cursor.text_start,
            cursor.text_size,
            pa.array(cursor.number, mask=~cursor.has_number),
        ],
        ["intact", "text_start", "text_size", "number"],
    )


class BatchCursor:
    """Tracks a read offset for each body in a batch. Stops reading a body once it is found to be corrupt."""

    def __init__(self, bodies: pa.Array):
        num_rows = len(bodies)
        bodies = bodies.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + num_rows + 1
        ]
        self._data = np.frombuffer(data or b"", np.uint8)
        self._start = bounds[:-1]
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.intact = np.ones(num_rows, bool)
        self.has_number = np.zeros(num_rows, bool)
        self.text_start, self.text_size, self.number = (
            np.zeros(num_rows, np.int32) for _ in range(3)
        )

    def read(
        self, node: str | list, rows: np.ndarray, named_types: dict, keep: bool = False
    ) -> None:
        """Advance each row past one value of the given type, at any nesting depth, storing it if ``keep`` is set."""
        stack = [self._steps(node, rows, named_types, keep)]
        while stack:
            if child := next(stack[-1], None):
                stack.append(child)
            else:
                stack.pop()

    def _steps(
        self, node: str | list, rows: np.ndarray, named_types: dict, keep: bool = False
    ) -> Iterator[Iterator]:
        """Consume the type's own bytes and yield a generator for each nested value, in encoding order."""
        rows = rows[self.intact[rows]]
        kind, *parts = [node] if isinstance(node, str) else node
        if not rows.size:
            return
        if kind in _FIXED_BYTE_WIDTHS or kind == "fixed":
            self._skip(rows, parts[0] if parts else _FIXED_BYTE_WIDTHS[kind])
        elif kind in _VARINT_BITS:
            numbers = self._integers(rows, _VARINT_BITS[kind])
            if keep:
                self.number[rows], self.has_number[rows] = numbers, True
        elif kind in ("string", "bytes"):
            sizes = self._integers(rows, 64)
            if keep:
                self.text_start[rows], self.text_size[rows] = (
                    self._at[rows] - self._start[rows] + 1,
                    sizes,
                )
            self._skip(rows, sizes)
        elif kind == "enum":
            self._choices(rows, parts[0])
        elif kind == "union":
            branch_indices = self._choices(rows, len(parts))
            for branch_index, branch in enumerate(parts):
                yield self._steps(
                    branch, rows[branch_indices == branch_index], named_types, keep
                )
        elif kind == "blocks":
            yield self._blocks(parts[0], rows, named_types)
        else:
            for part in parts if kind == "record" else [named_types[parts[0]]]:
                yield self._steps(part, rows, named_types)

    def _skip(self, rows: np.ndarray, sizes: np.ndarray | int) -> None:
        in_bounds = (sizes >= 0) & (sizes <= self._end[rows] - self._at[rows])
        self.intact[rows] &= in_bounds
        self._at[rows] += np.where(in_bounds, sizes, 0)

    def _integers(self, rows: np.ndarray, bits: int) -> np.ndarray:
        zigzag = np.zeros(rows.size, np.uint64)
        active = np.arange(rows.size)
        for shift in range(0, bits, 7):
            self._skip(rows[active], 1)
            active = active[self.intact[rows[active]]]
            byte = self._data[self._at[rows[active]] - 1]
            zigzag[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if bits - shift < 7:
                self.intact[rows[active]] &= byte < 1 << (bits - shift)
            active = active[byte >= 0x80]
            if not active.size:
                break
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _choices(self, rows: np.ndarray, count: int) -> np.ndarray:
        indices = self._integers(rows, 32)
        self.intact[rows] &= (indices >= 0) & (indices < count)
        return indices

    def _blocks(
        self, item_type: str | list, rows: np.ndarray, named_types: dict
    ) -> Iterator[Iterator]:
        """Skip an array or map, encoded as count-prefixed blocks and terminated by an empty block."""
        while rows.size:
            counts = self._integers(rows, 64)
            self._integers(
                rows[counts < 0], 64
            )  # a negative count is followed by the block's size
            rows = rows[counts != 0]
            remaining = np.abs(counts[counts != 0])
            active_rows = rows
            while active_rows.size:
                start = self._at[active_rows]
                yield self._steps(item_type, active_rows, named_types)
                has_more = (
                    (remaining > 1)
                    & self.intact[active_rows]
                    & (self._at[active_rows] > start)
                )
                active_rows = active_rows[has_more]
                remaining = remaining[has_more] - 1
            rows = rows[self.intact[rows]]
