"""Unit tests for the Python streaming pairing logic, checked against a record-at-a-time reference implementation."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgate.effects import CANCELS, COMPLETES, EXPIRED, PER_RECORD_EFFECTS, OVERDUE
from reelgate.functions.clock import to_epoch_micros
from reelgate.schemas import MOVIE, RATING
from reelgate.streaming import bundles
from reelgate.streaming.bundles import (
    KIND_RECORDS,
    Bundler,
    BundleRow,
    to_arrow_table,
    unpack,
)
from reelgate.streaming.processors import DelayQueue, PairingProcessor
from reelgate.streaming.rooms import Timeout
from tests.support.brute_force import simulate_pairing
from tests.support.tables import movie, rating, make_key_history

WAIT_LIMIT = timedelta(seconds=3)
TIMEOUTS = st.sampled_from(
    [None, Timeout(EXPIRED, 3_000_000), Timeout(OVERDUE, 3_000_000)]
)
STATE_FIELDS = {
    "movie_key": "string",
    "side": "string",
    "partition_no": "int32",
    "log_offset": "int64",
    "title": "string",
}
RECORD_SCHEMA = pa.schema(
    STATE_FIELDS | {"is_tombstone": "bool", "effect": "string", "at": "int64"}
)


class FakeMapState(dict):
    """In-memory fake of Spark's MapState."""

    exists, containsKey, getValue = dict.__len__, dict.__contains__, dict.get
    updateValue, removeKey, iterator = dict.__setitem__, dict.__delitem__, dict.items


class KeyGroupHarness:
    """Runs one key group through the stages of a query. Outcomes are (effect, offset, matched offset) tuples."""

    def __init__(
        self,
        timeout: Timeout | None,
        waiting: list[dict] = (),
        heavy_rows: int = 10**9,
        **options,
    ):
        self.bundler = Bundler(
            RECORD_SCHEMA,
            list(STATE_FIELDS),
            frozenset([*PER_RECORD_EFFECTS, OVERDUE]),
            timeout,
            heavy_rows,
        )
        self.state = defaultdict(FakeMapState)
        self.timers = set()
        self.processor = PairingProcessor(self.bundler, [MOVIE, RATING], **options)
        handle = SimpleNamespace(
            getMapState=lambda name, *_: self.state[name], registerTimer=self.timers.add
        )
        self.processor.init(handle)
        for bundle_row in self.send(waiting):
            self.processor.handleInitialState((0,), bundle_row, None)

    def send(self, records: list[dict], slice_rows: int = 10**9) -> list:
        rows = [
            record
            | {
                "at": to_epoch_micros(record["arrived_at"]),
                "slice": index // slice_rows,
                "name": record["log_offset"],
            }
            for index, record in enumerate(records)
        ]
        rows = [
            row | {"is_tombstone": row["title"] is None and row["score"] is None}
            for row in reversed(rows)
        ]
        table = pa.Table.from_pylist(
            rows, pa.schema([*RECORD_SCHEMA, ("slice", "int64"), ("name", "int64")])
        )
        return (
            [
                BundleRow(*row.values())
                for row in self.bundler.send(0, table).to_pylist()
            ]
            if rows
            else []
        )

    def take(self, records: list[dict], slice_rows: int = 10**9) -> Counter:
        bundle_rows = self.send(records, slice_rows)
        output_rows = bundle_rows and self.processor.handleInputRows(
            (0,), [row for row in bundle_rows if row.kind == KIND_RECORDS], None
        )
        return self._receive(
            [*output_rows, *(row for row in bundle_rows if row.kind != KIND_RECORDS)]
        )

    def pass_time(self, watermark_ms: int) -> Counter:
        timer_values = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark_ms)
        output_rows = []
        for timer in sorted(
            expiry_ms for expiry_ms in self.timers if expiry_ms <= watermark_ms
        ):
            self.timers.remove(timer)
            output_rows += self.processor.handleExpiredTimer(
                (0,), timer_values, SimpleNamespace(getExpiryTimeInMs=timer.__int__)
            )
        return self._receive(output_rows)

    def _receive(self, bundle_rows: list) -> Counter:
        by_slice = (
            [row for row in bundle_rows if row.slice == slice_id]
            for slice_id in {row.slice for row in bundle_rows}
        )
        rows = (
            row
            for slice_bundles in by_slice
            for row in self.bundler.receive(to_arrow_table(slice_bundles)).to_pylist()
        )
        return Counter(map(outcome, rows))


def outcome(row: dict) -> tuple:
    return row["effect"], row["log_offset"], row["met"] and row["met"]["log_offset"]


@st.composite
def record_sequences(draw) -> list[dict]:
    steps = draw(
        st.lists(
            st.tuples(
                st.sampled_from("ab"), st.sampled_from("MMRRmr"), st.integers(1, 4)
            ),
            max_size=40,
        )
    )
    times = accumulate(gap for _, _, gap in steps)
    record_specs = {
        "M": (movie, "title"),
        "m": (movie, None),
        "R": (rating, 60),
        "r": (rating, None),
    }
    return [
        record_specs[kind][0](key, record_specs[kind][1], time)
        for (key, kind, _), time in zip(steps, times, strict=True)
    ]


@settings(max_examples=200, deadline=None)
@given(record_sequences(), TIMEOUTS, st.integers(0, 40))
def test_outcomes_match_reference_implementation(records, timeout, split_index):
    expected, _ = simulate_pairing(
        records, limit=WAIT_LIMIT if timeout and timeout.effect == EXPIRED else None
    )
    harness = KeyGroupHarness(timeout)
    outcomes = harness.take(records[:split_index]) + harness.take(records[split_index:])
    assert Counter(
        item for item in outcomes.elements() if item[0] != OVERDUE
    ) == Counter(map(outcome, expected))


@settings(max_examples=500, deadline=None)
@given(
    record_sequences(),
    TIMEOUTS,
    st.integers(0, 40),
    st.integers(1, 20),
    st.sampled_from(["", "M", "R", "MR"]),
)
def test_hot_key_compaction_preserves_outcomes_and_state(
    records, timeout, split_index, slice_rows, initial_history
):
    waiting = make_key_history("a", initial_history)
    baseline = KeyGroupHarness(timeout, waiting)
    compacted = KeyGroupHarness(timeout, waiting, heavy_rows=1)
    for start, end in pairwise([0, split_index, 40]):
        assert compacted.take(records[start:end], slice_rows) == baseline.take(
            records[start:end]
        )
        assert all(
            compacted.state[side] == baseline.state[side] for side in (MOVIE, RATING)
        )


@pytest.mark.parametrize("pattern", ["mrMRRMrMmr", "MR", "R", "rm"])
def test_compacted_bundle_size_is_bounded_for_any_pattern(pattern):
    [compacted] = (
        row
        for row in KeyGroupHarness(None, heavy_rows=12).send(
            make_key_history("hot", pattern * 1000)
        )
        if row.kind == KIND_RECORDS
    )
    assert len(unpack(compacted.bundle)) <= 6


def test_bundles_respect_row_and_byte_limits_for_single_key_and_timestamp(monkeypatch):
    monkeypatch.setattr(bundles, "MAX_ROWS", 100)
    monkeypatch.setattr(bundles, "MAX_BYTES", 50_000)
    records = make_key_history(
        "hot", ["M" + "x" * 5000] * 100 + ["R"] * 900, gap=timedelta(0)
    )
    harness = KeyGroupHarness(None, heavy_rows=12)
    assert all(
        len(unpack(row.bundle)) <= 100 and len(row.bundle) < 55_000
        for row in harness.send(records)
    )
    assert harness.take(records) == Counter(map(outcome, simulate_pairing(records)[0]))


def test_match_clears_both_buffered_sides_and_tombstone_clears_only_its_own():
    waiting_movie, waiting_rating, new_rating, movie_tombstone = make_key_history(
        "k", "MRRm"
    )
    harness = KeyGroupHarness(None, [waiting_movie, waiting_rating])
    assert list(harness.take([new_rating])) == [
        (COMPLETES, new_rating["log_offset"], waiting_movie["log_offset"])
    ]
    assert harness.state == {MOVIE: {}, RATING: {}}

    harness = KeyGroupHarness(None, [waiting_movie, waiting_rating])
    assert list(harness.take([movie_tombstone])) == [
        (CANCELS, movie_tombstone["log_offset"], waiting_movie["log_offset"])
    ]
    assert list(harness.state[RATING]) == [("k",)]


def test_overdue_record_is_reported_once_and_stays_in_state():
    [waiting_movie] = make_key_history("k", "M")
    harness = KeyGroupHarness(Timeout(OVERDUE, 10), [waiting_movie])
    [deadline] = harness.timers
    assert not harness.pass_time(deadline - 1)
    assert list(harness.pass_time(deadline)) == [
        (OVERDUE, waiting_movie["log_offset"], None)
    ]
    assert not harness.timers and ("k",) in harness.state[MOVIE]
    assert [effect for effect, *_ in harness.take([rating("k", 60, 99)])] == [COMPLETES]


@settings(max_examples=300, deadline=None)
@given(
    record_sequences(),
    st.integers(0, 40),
    st.integers(1, 20),
    st.sampled_from([1, 10**9]),
)
def test_expired_records_are_not_stored_for_ordered_input(
    records, split_index, slice_rows, heavy_rows
):
    harness = KeyGroupHarness(
        Timeout(EXPIRED, 3_000_000), heavy_rows=heavy_rows, ordered=True
    )
    outcomes = Counter()
    for batch in filter(None, (records[:split_index], records[split_index:])):
        outcomes += harness.take(batch, slice_rows)
        expiry_cutoff = to_epoch_micros(batch[-1]["arrived_at"] - WAIT_LIMIT)
        assert all(
            entry[-1] >= expiry_cutoff
            for side in (MOVIE, RATING)
            for entry in harness.state[side].values()
        )
    assert outcomes == Counter(
        map(outcome, simulate_pairing(records, limit=WAIT_LIMIT)[0])
    )


def test_reads_state_only_for_keys_in_batch(monkeypatch):
    harness = KeyGroupHarness(None, [movie(f"k{i}", "title", 0) for i in range(400)])
    accessed_keys = []
    monkeypatch.setattr(
        FakeMapState,
        "getValue",
        lambda store, key: accessed_keys.append(key) or store.get(key),
    )
    monkeypatch.setattr(
        FakeMapState,
        "iterator",
        lambda store: accessed_keys.extend(store) or store.items(),
    )
    outcomes = harness.take([rating(f"k{i}", 60, 1) for i in range(390, 500)])
    assert sum(effect == COMPLETES for effect, *_ in outcomes) == 10
    assert sorted(accessed_keys) == [(f"k{i}",) for i in range(390, 400)]


def test_delay_queue_compresses_buffered_rows():
    state = FakeMapState()
    rows = pa.table(
        {"due": range(1, 5001), "title": [f"title {i}" for i in range(5000)]}
    )
    queue = DelayQueue(
        SimpleNamespace(getMapState=lambda *_: state, registerTimer=lambda _: None)
    )
    queue.add(rows)
    assert sum(len(bundle) for (bundle,) in state.values()) < rows.nbytes / 2
    assert pa.concat_tables(queue.take(1, 5000)) == rows and not state
