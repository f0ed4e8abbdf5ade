"""Stateful processors whose state I/O scales with the micro-batch size, not the total state size."""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState

from reelgate.effects import EXPIRED, LATE
from reelgate.schemas import KEY, SIDES
from reelgate.streaming.bundles import (
    KIND_OUTCOMES,
    KIND_RECORDS,
    KIND_WAITING,
    Bundler,
    BundleRow,
    chunk_table,
    serialize_bundle,
    to_bundle_rows,
    unpack,
)
from reelgate.streaming.clock import MAX_WATERMARK_MS
from reelgate.streaming.rooms import NO_ROW, REPORTED_MARKER, PairingTransitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One point lookup costs about as much as scanning this many keys or full entries, respectively.
_KEYS_PER_LOOKUP, _ENTRIES_PER_LOOKUP = 8, 2
_POINT_LOOKUP_THRESHOLD = 32
# Convert entries in batches: they use several times more memory as Python objects than in Arrow.
_ENTRY_BATCH_SIZE = 1024


class DelayQueue:
    """Buffers rows in state until the arrival clock reaches their ``due`` time, in microseconds."""

    def __init__(self, handle: StatefulProcessorHandle):
        self._handle = handle
        self._bundles = handle.getMapState(
            "agenda", "timer long, number int", "bundle binary"
        )

    def add(self, rows: pa.Table) -> None:
        for chunk in chunk_table(rows.sort_by("due")):
            expiry = min(max(chunk["due"][0].as_py(), 1), MAX_WATERMARK_MS)
            bundle_index = next(
                i for i in count() if not self._bundles.containsKey((expiry, i))
            )
            self._bundles.updateValue(
                (expiry, bundle_index), (serialize_bundle(chunk),)
            )
            self._handle.registerTimer(expiry)

    def take(self, expiry: int, watermark: int) -> Iterator[pa.Table]:
        """Dequeue an expired timer's rows that are due at the watermark and reschedule the rest."""
        for bundle_index in count():
            if not (entry := self._bundles.getValue((expiry, bundle_index))):
                return
            self._bundles.removeKey((expiry, bundle_index))
            rows = unpack(entry[0])
            num_due = (
                len(rows)
                if watermark >= MAX_WATERMARK_MS
                else np.searchsorted(rows["due"].to_numpy(), watermark, "right")
            )
            self.add(rows.slice(num_due))
            yield rows.slice(0, num_due)


class ReorderBufferProcessor(StatefulProcessor):
    """Emits bundled rows once they are ``due``. Rows arriving at or behind the watermark are emitted as late."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._agenda = DelayQueue(handle)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        for table in (unpack(row.bundle) for row in rows):
            past_due = (table["due"].to_numpy() <= watermark) & (watermark > 0)
            self._agenda.add(table.filter(~past_due))
            # At the maximum watermark (e.g. at the end of a replay), rows are neither buffered nor marked late.
            if watermark < MAX_WATERMARK_MS:
                table = table.drop_columns("effect").append_column(
                    "effect", table["effect"].fill_null(LATE)
                )
            yield from to_bundle_rows(
                key[0], None, KIND_RECORDS, table.filter(past_due)
            )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for table in self._agenda.take(
            expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()
        ):
            yield from to_bundle_rows(key[0], None, KIND_RECORDS, table)


class PairingProcessor(StatefulProcessor):
    """Pairs the records of one key group. Each waiting record is stored by key in its side's state store.

    Bundles with a negative grouping key need no state and are passed through.

    :param ordered: whether records are time-ordered across micro-batches. If so, a record that times out within its
        own micro-batch expires immediately instead of being stored until the watermark catches up.
    """

    def __init__(self, bundler: Bundler, store_names: list[str], ordered: bool = False):
        self._bundler = bundler
        self._store_names = store_names
        self._expires_early = (
            ordered
            and bundler.timeout is not None
            and bundler.timeout.effect == EXPIRED
        )
        self._kept = pa.schema(map(bundler.records.field, [*bundler.kept, "at"]))
        # Store timestamps as microseconds, since Spark would convert them through the worker's local time zone.
        self._entry = pa.schema(
            field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
            for field in self._kept
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        entry_schema = from_arrow_schema(self._entry)
        self._stores = [
            handle.getMapState(name, f"{KEY} string", entry_schema)
            for name in self._store_names
        ]
        self._deadlines = DelayQueue(handle) if self._bundler.timeout else None

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._put(unpack(initialState.bundle))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] < 0:
            yield from (
                BundleRow(row.key_group, row.slice, row.kind, row.bundle)
                for row in rows
            )
            return
        incoming = pa.concat_tables(
            [unpack(row.bundle) for row in rows], promote_options="default"
        )
        records, transitions = self._bundler.play(
            [self._fetch(incoming[KEY])], [incoming]
        )
        if len(expired := self._save(records, transitions)):
            yield from to_bundle_rows(
                key[0], None, KIND_OUTCOMES, self._bundler.timeouts(records, expired)
            )

        digest_rows = np.flatnonzero(records["slice"].is_valid())
        slice_ids, first_indices = np.unique(
            records["slice"].take(digest_rows).to_numpy(), return_index=True
        )
        for slice_id, row in zip(slice_ids.tolist(), digest_rows[first_indices]):
            if not transitions.opens[row]:
                waiting = self._bundler.waiting(
                    records, transitions.left[:, row - 1], transitions.since[:, row - 1]
                )
                yield from to_bundle_rows(key[0], slice_id, KIND_WAITING, waiting)
        yield from to_bundle_rows(
            key[0], None, KIND_OUTCOMES, self._bundler.report(records, transitions)
        )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # The watermark is the last fully elapsed microsecond; see reelgate.streaming.clock.
        watermark = timerValues.getCurrentWatermarkInMs()
        timeout = self._bundler.timeout
        for due in self._deadlines.take(
            expiredTimerInfo.getExpiryTimeInMs(), watermark
        ):
            waiting = self._fetch(due[KEY])
            timed_out = waiting.filter(
                pc.less_equal(waiting["at"], watermark - timeout.micros)
            )
            if not len(timed_out):
                continue
            if timeout.effect == EXPIRED:
                self._remove(timed_out)
            else:
                self._put(
                    timed_out.drop_columns("at").append_column(
                        "at", pa.repeat(REPORTED_MARKER, len(timed_out))
                    )
                )
            yield from to_bundle_rows(
                key[0],
                None,
                KIND_OUTCOMES,
                self._bundler.timeouts(timed_out, np.arange(len(timed_out))),
            )

    def _save(self, records: pa.Table, transitions: PairingTransitions) -> np.ndarray:
        """Persist only the net state changes. Return the indices of rows that expire instead of being stored."""
        is_last = np.roll(transitions.opens, -1)
        was_waiting = records["is_waiting"].is_valid().to_numpy()
        waiting_rows = transitions.left[:, is_last]
        wait_starts = transitions.since[:, is_last]
        timestamps = records["at"].to_numpy()
        is_expired = np.zeros(waiting_rows.shape, bool)
        if self._expires_early:
            is_expired = (waiting_rows != NO_ROW) & (
                timestamps[~was_waiting].max() - wait_starts
                > self._bundler.timeout.micros
            )
        expired = waiting_rows[is_expired]
        waiting_rows = np.where(is_expired, NO_ROW, waiting_rows)
        changed = ~was_waiting[waiting_rows] | (wait_starts != timestamps[waiting_rows])
        self._put(
            self._bundler.waiting(records, waiting_rows[changed], wait_starts[changed])
        )
        previous_state = records.filter(was_waiting)
        sides = pc.index_in(previous_state["side"], pa.array(SIDES)).to_numpy()
        self._remove(
            previous_state.filter(
                waiting_rows[sides, previous_state["room"].to_numpy()] == NO_ROW
            )
        )
        return expired

    def _fetch(self, keys: pa.ChunkedArray) -> pa.Table:
        unique_keys = set(keys.unique().to_pylist())
        entries = [
            entry
            for store in self._stores
            for entry in _get_state_entries(store, unique_keys)
        ]
        columns = list(zip(*entries)) or [()] * len(self._entry)
        return pa.table(list(map(list, columns)), schema=self._entry).cast(self._kept)

    def _put(self, waiting: pa.Table) -> None:
        batches = (
            waiting.select(self._entry.names)
            .cast(self._entry)
            .to_batches(_ENTRY_BATCH_SIZE)
        )
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            self._stores[SIDES.index(entry["side"])].updateValue(
                (entry[KEY],), tuple(entry.values())
            )
        if self._deadlines:
            unreported = waiting.filter(pc.not_equal(waiting["at"], REPORTED_MARKER))
            self._deadlines.add(
                pa.table(
                    {
                        KEY: unreported[KEY],
                        "due": pc.add(unreported["at"], self._bundler.timeout.micros),
                    }
                )
            )

    def _remove(self, records: pa.Table) -> None:
        for key, side in zip(records[KEY].to_pylist(), records["side"].to_pylist()):
            self._stores[SIDES.index(side)].removeKey((key,))


def _get_state_entries(store: MapState, keys: set[str]) -> list[tuple]:
    """Return the entries for ``keys``, using a full scan if they cover most of the store and point lookups otherwise.

    If the store is small enough, an initial key scan filters out the keys that are not present.
    """
    if not store.exists():
        return []
    if len(keys) > _POINT_LOOKUP_THRESHOLD:
        scan_limit = _KEYS_PER_LOOKUP * len(keys)
        if (
            len(stored_keys := [key for (key,) in islice(store.keys(), scan_limit)])
            < scan_limit
        ):
            keys = keys.intersection(stored_keys)
            if len(stored_keys) < _ENTRIES_PER_LOOKUP * len(keys):
                return [entry for (key,), entry in store.iterator() if key in keys]
    return [entry for key in keys if (entry := store.getValue((key,)))]
