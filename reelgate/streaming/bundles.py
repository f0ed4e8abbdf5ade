"""Stateless stages of streaming pairing that run in the executors' Python workers.

Spark passes rows to a stateful processor one Python object at a time. To reduce that overhead, records are
exchanged in *bundles*: size-bounded Arrow tables, each serialized into a single binary value.

A *bundle row* holds a bundle, its kind, and the key group and slice that it belongs to.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Row

from reelgate.schemas import KEY, POSITION, RATING
from reelgate.streaming.rooms import (
    EFFECTS,
    NO_ENDING,
    NO_ROW,
    PairingTransitions,
    Timeout,
    Turns,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS, MAX_BYTES = 100_000, 16 << 20

# Bundle kinds. Only KIND_RECORDS is routed to its key group's state.
KIND_RECORDS = "records"  # also includes digests, whose rows carry their slice ID
KIND_SLICE = "slice"  # the records that a digest summarizes
KIND_WAITING = "waiting"  # the records waiting at the start of that slice
KIND_OUTCOMES = "outcomes"

BundleRow = Row("key_group", "slice", "kind", "bundle")
BUNDLE_ROW_DDL = "key_group bigint, slice bigint, kind string, bundle binary"
_BUNDLE_ROW_ARROW_SCHEMA = pa.schema(
    zip(BundleRow, ("int64", "int64", "string", "binary"), strict=True)
)


@dataclass(frozen=True)
class Bundler:
    """Arrow transformations that run before and after the stateful processor.

    :param records: the record schema, including ``effect`` and the timestamp ``at`` in microseconds.
    :param kept: the columns stored in state for a waiting record.
    :param wanted: the effects to emit.
    :param heavy_rows: a key with more records than this in one slice sends digests to the state instead.
    """

    records: pa.Schema
    kept: list[str]
    wanted: frozenset[str]
    timeout: Timeout | None
    heavy_rows: int

    def send(self, group: int, rows: pa.Table) -> pa.Table:
        """Deduplicate and bundle complete slices of a key group. Records in a negative group bypass pairing."""
        rows = _deduplicate_sorted(_sort_for_pairing(rows))
        records = rows.select(self.records.names).cast(self.records)
        if group < 0:
            bypassed = self.outcomes(
                records,
                records["effect"],
                np.arange(len(records)),
                np.full(len(records), NO_ROW),
            )
            return to_arrow_table(to_bundle_rows(group, None, KIND_OUTCOMES, bypassed))

        starts = np.flatnonzero(_changes(rows["room"], rows["slice"].fill_null(0)))
        sizes = np.diff(starts, append=len(rows))
        is_heavy = (sizes > self.heavy_rows) & rows["slice"].is_valid().to_numpy()[
            starts
        ]
        state_inputs = [records.filter(np.repeat(~is_heavy, sizes))]
        slice_bundles = []
        for start, size in zip(starts[is_heavy].tolist(), sizes[is_heavy].tolist()):
            for chunk in chunk_table(records.slice(start, size)):
                slice_id = rows["name"][start].as_py()
                start = start + len(chunk)
                indices, endings = self.play([], [chunk])[1].digest()
                digest = chunk.take(indices).append_column("ending", pa.array(endings))
                state_inputs.append(
                    digest.append_column("slice", pa.array([slice_id] * len(indices)))
                )
                slice_bundles.append(
                    BundleRow(group, slice_id, KIND_SLICE, serialize_bundle(chunk))
                )
        return to_arrow_table(
            [
                *to_bundle_rows(
                    group,
                    None,
                    KIND_RECORDS,
                    concat_arrow_tables(self.records, state_inputs),
                ),
                *slice_bundles,
            ]
        )

    def receive(self, bundle_rows: pa.Table) -> pa.Table:
        """Return one key group's outcomes, or compute one slice's outcomes from the records waiting at its start."""
        tables_by_kind = defaultdict(list)
        for row in bundle_rows.to_pylist():
            tables_by_kind[row["kind"]].append(unpack(row["bundle"]))
        if KIND_SLICE not in tables_by_kind:
            return pa.concat_tables(tables_by_kind[KIND_OUTCOMES])
        return self.report(
            *self.play(tables_by_kind[KIND_WAITING], tables_by_kind[KIND_SLICE])
        )

    def play(
        self, waiting: list[pa.Table], incoming: list[pa.Table]
    ) -> tuple[pa.Table, PairingTransitions]:
        """Return the waiting and incoming records in pairing order, along with their state transitions."""
        flagged = [
            table.append_column("is_waiting", pa.repeat(True, len(table)))
            for table in waiting
        ]
        extra_fields = pa.schema(
            {"is_waiting": pa.bool_(), "ending": pa.int64(), "slice": pa.int64()}
        )
        records = _sort_for_pairing(
            concat_arrow_tables(
                pa.unify_schemas([self.records, extra_fields]), [*flagged, *incoming]
            ),
            "is_waiting",
        )
        events = Turns(
            room=records["room"].to_numpy(),
            side=pc.equal(records["side"], RATING).to_numpy().astype(np.intp),
            is_tombstone=records["is_tombstone"].fill_null(False).to_numpy(),
            is_waiting=records["is_waiting"].is_valid().to_numpy(),
            at=records["at"].to_numpy(),
            ending=records["ending"].fill_null(NO_ENDING).to_numpy(),
        )
        return records, PairingTransitions(events, self.timeout)

    def report(self, records: pa.Table, transitions: PairingTransitions) -> pa.Table:
        """Return the requested outcomes for new records. Digests are skipped because their slices emit separately."""
        is_reportable = pc.and_(
            records["is_waiting"].is_null(), records["slice"].is_null()
        ).to_numpy()
        rows = np.flatnonzero(
            is_reportable & np.isin(EFFECTS, list(self.wanted))[transitions.effect]
        )
        outcomes = self.outcomes(
            records,
            pa.array(EFFECTS).take(transitions.effect[rows]),
            rows,
            transitions.met[rows],
        )
        timed_out = transitions.timed_out[
            is_reportable & (transitions.timed_out != NO_ROW)
        ]
        return (
            pa.concat_tables([outcomes, self.timeouts(records, timed_out)])
            if len(timed_out)
            else outcomes
        )

    def timeouts(self, records: pa.Table, rows: np.ndarray) -> pa.Table:
        """Return timeout outcomes for the given row indices, or an empty table if that effect was not requested."""
        records = concat_arrow_tables(self.records, [records])
        rows = rows if self.timeout.effect in self.wanted else rows[:0]
        return self.outcomes(
            records,
            pa.repeat(self.timeout.effect, len(rows)),
            rows,
            np.full(len(rows), NO_ROW),
        )

    def outcomes(
        self, records: pa.Table, effects: pa.Array, rows: np.ndarray, met: np.ndarray
    ) -> pa.Table:
        """Return the records at the given row indices, each with its ``effect`` and its matched record in ``met``."""
        selected = (
            records.select(self.records.names).drop_columns(["at", "effect"]).take(rows)
        )
        matches = (
            records.select(self.kept)
            .to_struct_array()
            .take(pa.array(met, mask=met == NO_ROW))
        )
        return selected.append_column("effect", effects).append_column("met", matches)

    def waiting(
        self, records: pa.Table, rows: np.ndarray, since: np.ndarray
    ) -> pa.Table:
        """Return the state columns and wait start time for the given row indices, skipping ``NO_ROW``."""
        return (
            records.select(self.kept)
            .take(rows[rows != NO_ROW])
            .append_column("at", pa.array(since[rows != NO_ROW]))
        )


def chunk_table(table: pa.Table) -> Iterator[pa.Table]:
    """Split a table into consecutive chunks that each fit in a bundle. An empty table yields nothing."""
    if len(table) > MAX_ROWS or len(table) > 1 and table.nbytes > MAX_BYTES:
        yield from chunk_table(table.slice(0, len(table) // 2))
        yield from chunk_table(table.slice(len(table) // 2))
    elif len(table):
        yield table


def to_bundle_rows(
    group: int, slice_id: int | None, kind: str, table: pa.Table
) -> Iterator[Row]:
    return (
        BundleRow(group, slice_id, kind, serialize_bundle(chunk))
        for chunk in chunk_table(table)
    )


def to_arrow_table(rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(
        [row.asDict() for row in rows], _BUNDLE_ROW_ARROW_SCHEMA
    )


def unbundle(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Deserialize a column of bundles one at a time, filling missing schema columns with nulls."""
    for bundle in (bundle for batch in batches for bundle in batch["bundle"]):
        yield from concat_arrow_tables(schema, [unpack(bundle.as_py())]).select(
            schema.names
        ).to_batches()


def concat_arrow_tables(schema: pa.Schema, tables: Iterable[pa.Table]) -> pa.Table:
    return pa.concat_tables(
        [pa.Table.from_batches([], schema), *tables], promote_options="default"
    )


def serialize_bundle(table: pa.Table) -> bytes:
    """Serialize to Arrow IPC, compressed because each transfer copies it and Spark buffers a task's timer output."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(bundle: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        bundle, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _sort_for_pairing(records: pa.Table, *leading_columns: str) -> pa.Table:
    """Add each record's key index as ``room``, then sort by that index and into pairing order."""
    records = records.append_column(
        "room", pc.index_in(records[KEY], records[KEY].unique())
    )
    return records.sort_by(
        [(name, "ascending") for name in ("room", *leading_columns, "at", *POSITION)]
    )


def _deduplicate_sorted(ordered: pa.Table) -> pa.Table:
    return ordered.filter(_changes(*ordered.select(["at", *POSITION]).columns))


def _changes(*columns: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of the columns."""
    differs = reduce(
        pc.or_, (pc.not_equal(column[1:], column[:-1]) for column in columns)
    )
    return np.concatenate([[True], differs.to_numpy()]).astype(bool)
