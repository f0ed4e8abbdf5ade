"""Decodes complete Avro records with any schema. All bodies in a batch are decoded together, field by field.

Avro types map to their Spark equivalents, and enums to their symbols. A union of null and one type maps to that type;
a wider union maps to a struct of ``member0``, ``member1`` and so on. Spark schemas cannot be recursive, so a record
nested within itself is kept as raw Avro bytes. Its leaf values are still listed, at any nesting depth.
"""

import sys
from collections.abc import Generator, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from reelgate.functions.avro import BatchCursor
from reelgate.functions.avro_types import AvroType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_FIELDS = {
    "field_path": pa.string(),
    "value_type": pa.string(),
    "long_value": pa.int64(),
    "double_value": pa.float64(),
    "boolean_value": pa.bool_(),
    "text_value": pa.string(),
}
LEAVES_TYPE = from_arrow_type(pa.list_(pa.struct(_LEAF_FIELDS)))

_LEAF_COLUMNS = {
    "int": "long_value",
    "long": "long_value",
    "float": "double_value",
    "double": "double_value",
    "boolean": "boolean_value",
}
_FIXED_WIDTH_DTYPES = {
    "boolean": np.dtype("u1"),
    "float": np.dtype("<f4"),
    "double": np.dtype("<f8"),
}

# Nulls are encoded as zero bytes, so a few corrupt bytes can declare an array of nulls too large to fit in memory.
MAX_EMPTY_ITEMS = 1 << 16

DecodeSteps = Generator[Generator, pa.Array, pa.Array]


def decode_record(body: Column, schema: AvroType) -> Column:
    """Decode a body into an ``intact`` flag and, if intact, its typed ``value`` and ``leaves`` with JSON Pointer paths.

    Malformed UTF-8 is replaced with U+FFFD, and duplicate map keys keep the last value. A body containing an array of
    more than ``MAX_EMPTY_ITEMS`` zero-length items is treated as corrupt.
    """

    def decode_batch(bodies: pa.Array) -> pa.Array:
        return decode_bodies(bodies, schema)

    return arrow_udf(
        decode_batch, from_arrow_type(decode_batch(pa.array([], pa.binary())).type)
    ).asNondeterministic()(body)


def decode_bodies(bodies: pa.Array, schema: AvroType) -> pa.Array:
    decoder = _RecordDecoder(bodies)
    stack = [
        decoder.value(schema, np.arange(len(bodies)), pa.repeat("", len(bodies)), ())
    ]
    value = None
    while stack:
        try:
            stack.append(stack[-1].send(value))
            value = None
        except StopIteration as stop:
            stack.pop()
            value = stop.value
    return pa.StructArray.from_arrays(
        [pa.array(decoder.intact), value, decoder.leaves()],
        ["intact", "value", "leaves"],
    )


def column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to names that collide with an earlier one under Spark's case-insensitive resolution."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


class _RecordDecoder(BatchCursor):
    """A cursor that collects decoded values. A corrupt body gets arbitrary values of the right types and no leaves."""

    def __init__(self, bodies: pa.Array):
        super().__init__(bodies)
        self._leaves = [
            pa.schema(
                {"row": pa.int64(), "at": pa.int64(), **_LEAF_FIELDS}
            ).empty_table()
        ]
        self._overridden = np.zeros(len(self._data) + 1, bool)

    def leaves(self) -> pa.Array:
        table = pa.concat_tables(self._leaves, promote_options="default")
        table = table.filter(
            self.intact[table["row"].to_numpy()]
            & ~self._overridden[table["at"].to_numpy()]
        )
        table = table.sort_by("row")
        leaves = pa.StructArray.from_arrays(
            [table[name].combine_chunks() for name in _LEAF_FIELDS], list(_LEAF_FIELDS)
        )
        return pa.ListArray.from_arrays(
            _list_offsets(table["row"].to_numpy(), len(self.intact)), leaves
        )

    def value(
        self,
        node: AvroType,
        rows: np.ndarray,
        paths: pa.Array,
        ancestors: tuple[AvroType, ...],
    ) -> DecodeSteps:
        """Decode one value per row. Yields a generator for each nested value and receives its result via ``send``."""
        start = self._at[rows]
        if node in ancestors:
            if rows.size:
                yield self.value(node, rows, paths, ())
            return self._bytes_from(start, rows)
        if node.kind == "record":
            fields = []
            for name, part in zip(node.names, node.parts, strict=True):
                fields.append(
                    (
                        yield self.value(
                            part,
                            rows,
                            _child_paths(paths, pa.scalar(name)),
                            (*ancestors, node),
                        )
                    )
                )
            # Parquet cannot store a struct without fields.
            fields = fields or [pa.nulls(rows.size, pa.string())]
            return pa.StructArray.from_arrays(
                fields, column_names(node.names or ["_empty"])
            )
        if node.parts and node.kind == "union":
            return (yield self._union(node, rows, paths, ancestors))
        if node.parts:
            return (yield self._collection(node, rows, paths, ancestors))

        values = leaf_values = self._plain(node, rows)
        if node.kind in ("bytes", "fixed"):
            leaf_values = pa.array(map(bytes.hex, values.to_pylist()), pa.string())
        column = _LEAF_COLUMNS.get(node.kind, "text_value")
        leaf = {
            "field_path": paths,
            "value_type": pa.repeat(node.kind, rows.size),
            column: leaf_values.cast(_LEAF_FIELDS[column]),
        }
        self._leaves.append(pa.table({"row": rows, "at": start, **leaf}))
        return values

    def _plain(self, node: AvroType, rows: np.ndarray) -> pa.Array:
        if node.kind == "null":
            return pa.nulls(rows.size, pa.string())
        if node.kind == "int":
            return pa.array(self._integers(rows, 32).astype(np.int32))
        if node.kind == "long":
            return pa.array(self._integers(rows, 64))
        if node.kind in ("enum", "union"):
            indices = self._choices(rows, len(node.names))
            return pa.array(node.names, pa.string()).take(
                pa.array(indices, mask=~self.intact[rows])
            )
        if node.kind in _FIXED_WIDTH_DTYPES:
            dtype = _FIXED_WIDTH_DTYPES[node.kind]
            self._skip(rows, dtype.itemsize)
            intact = self.intact[rows]
            numbers = np.zeros(rows.size, dtype)
            numbers[intact] = self._data[
                self._at[rows[intact], None] + np.arange(-dtype.itemsize, 0)
            ].view(dtype)[:, 0]
            return pa.array(numbers != 0 if node.kind == "boolean" else numbers)
        sizes = node.size if node.kind == "fixed" else self._integers(rows, 64)
        start = self._at[rows]
        self._skip(rows, sizes)
        data = self._bytes_from(start, rows)
        return _decode_utf8(data) if node.kind == "string" else data

    def _bytes_from(self, start: np.ndarray, rows: np.ndarray) -> pa.Array:
        """Return the bytes from ``start`` to each row's cursor by splitting at both and taking every other slice."""
        offsets = np.append(np.stack([start, self._at[rows]], axis=1), len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        slices = pa.Array.from_buffers(pa.large_binary(), 2 * rows.size, buffers)
        return slices.take(2 * np.arange(rows.size)).cast(pa.binary())

    def _union(
        self,
        node: AvroType,
        rows: np.ndarray,
        paths: pa.Array,
        ancestors: tuple[AvroType, ...],
    ) -> DecodeSteps:
        branch_indices = self._choices(rows, len(node.parts))
        members = []
        for branch_index, branch in enumerate(node.parts):
            in_branch = (branch_indices == branch_index) & self.intact[rows]
            values = yield self.value(
                branch, rows[in_branch], paths.filter(in_branch), ancestors
            )
            if branch.kind != "null" or len(node.parts) == 1:
                members.append(
                    values.take(pa.array(np.cumsum(in_branch) - 1, mask=~in_branch))
                )
        names = [f"member{index}" for index in range(len(members))]
        return (
            members[0]
            if len(members) == 1
            else pa.StructArray.from_arrays(members, names)
        )

    def _collection(
        self,
        node: AvroType,
        rows: np.ndarray,
        paths: pa.Array,
        ancestors: tuple[AvroType, ...],
    ) -> DecodeSteps:
        """Decode an array or map. Each iteration reads the next item of every active row; the last one reads none."""
        parent_indices = np.arange(rows.size)
        remaining = np.zeros(rows.size, np.int64)
        batches = []
        is_map = node.kind == "map"
        while parent_indices.size or not batches:
            at_block_start = parent_indices[remaining[parent_indices] == 0]
            counts = self._integers(rows[at_block_start], 64)
            self._integers(
                rows[at_block_start[counts < 0]], 64
            )  # a negative count is followed by the block's size
            remaining[at_block_start] = np.abs(counts)
            self.intact[rows[at_block_start]] &= remaining[at_block_start] >= 0
            parent_indices = parent_indices[
                (remaining[parent_indices] != 0) & self.intact[rows[parent_indices]]
            ]
            remaining[parent_indices] -= 1
            active_rows = rows[parent_indices]
            start = self._at[rows[parent_indices]]
            keys = (
                self._plain(AvroType("string"), active_rows)
                if is_map
                else pa.repeat(str(len(batches)), parent_indices.size)
            )
            items = yield self.value(
                node.parts[0],
                active_rows,
                _child_paths(paths.take(parent_indices), keys),
                ancestors,
            )
            end = self._at[active_rows]
            self.intact[active_rows] &= (end > start) | (
                remaining[parent_indices] < MAX_EMPTY_ITEMS - len(batches)
            )
            batches.append(
                pa.table(
                    {
                        "owner": parent_indices,
                        "key": keys,
                        "item": items,
                        "start": start,
                        "end": end,
                    }
                )
            )
        entries = pa.concat_tables(batches).sort_by("owner")
        entries = self._last_of_each_key(entries) if is_map else entries
        offsets = _list_offsets(entries["owner"].to_numpy(), rows.size)
        items = entries["item"].combine_chunks()
        if is_map:
            return pa.MapArray.from_arrays(
                offsets, entries["key"].combine_chunks(), items
            )
        return pa.ListArray.from_arrays(offsets, items)

    def _last_of_each_key(self, entries: pa.Table) -> pa.Table:
        starts = entries["start"].to_numpy()
        ends = entries["end"].to_numpy()
        last_per_key = entries.group_by(["owner", "key"], use_threads=False).aggregate(
            [("start", "max")]
        )
        is_last = np.isin(starts, last_per_key["start_max"].to_numpy())
        for start, end in zip(starts[~is_last], ends[~is_last], strict=True):
            self._overridden[start + 1 : end + 1] = True
        return entries.filter(is_last)


def _child_paths(paths: pa.Array, names: pa.Array | pa.Scalar) -> pa.Array:
    escaped = pc.replace_substring(pc.replace_substring(names, "~", "~0"), "/", "~1")
    return pc.binary_join_element_wise(paths, escaped, "/")


def _list_offsets(parent_indices: np.ndarray, num_rows: int) -> np.ndarray:
    return np.searchsorted(parent_indices, np.arange(num_rows + 1)).astype(np.int32)


def _decode_utf8(data: pa.Array) -> pa.Array:
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                value.decode(errors="replace")
                for value in data.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )
