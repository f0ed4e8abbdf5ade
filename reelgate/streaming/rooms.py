"""Vectorised state transitions for pairing streaming records with waiting records of the same key.

This is the closed form of ``reelgate.operators.latch``. Records are referenced only by row index.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from reelgate.effects import (
    CANCELS,
    COMPLETES,
    EXPIRED,
    NO_EFFECT,
    REJECTED,
    REPLACES,
    WAITS,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ROW = -1
# Sentinel wait start time for a record that has already been reported as overdue.
REPORTED_MARKER = 2**62
# Effects of a live record, then of a tombstone, by what is waiting: nothing, the same side, the other side or both.
EFFECTS = (WAITS, REPLACES, COMPLETES, COMPLETES, NO_EFFECT, CANCELS, REJECTED, CANCELS)

# Bit flags for ``ending``. _WAITS: the record waits. _REVERSIBLE: invert if the previous live record was left waiting.
NO_ENDING, _WAITS, _REVERSIBLE = -1, 1, 2


class Timeout(NamedTuple):
    """Timeout policy: a record that has waited longer than ``micros`` either expires or is reported as overdue."""

    effect: str
    micros: int


class Turns(NamedTuple):
    """Columnar events sorted by key index (``room``). Each key's waiting records come first, then new ones in order.

    ``side`` is 0 or 1. ``at`` is a new record's timestamp or a waiting record's wait start time, in microseconds.
    """

    room: np.ndarray
    side: np.ndarray
    is_tombstone: np.ndarray
    is_waiting: np.ndarray
    at: np.ndarray
    ending: np.ndarray


class PairingTransitions:
    """Computes each event's ``effect`` (an index into ``EFFECTS``) and matched row (``met``).

    For each side and event, ``left`` is the row still waiting afterwards and ``since`` is its wait start time.
    ``timed_out`` is the row whose timeout is first detected at that event.
    """

    def __init__(self, events: Turns, timeout: Timeout | None):
        self._turns = events
        self._rows = np.arange(len(events.room))
        self.opens = np.diff(events.room, prepend=NO_ROW) != 0
        self._first = np.maximum.accumulate(self._rows * self.opens)
        self._live = ~events.is_tombstone & ~events.is_waiting
        expires = timeout is not None and timeout.effect == EXPIRED

        def is_timed_out(rows: np.ndarray) -> np.ndarray:
            if timeout is None:
                return np.zeros(rows.shape, bool)
            return (
                (rows != NO_ROW)
                & ~events.is_waiting
                & (events.at - events.at[rows] > timeout.micros)
            )

        def mask_expired(rows: np.ndarray) -> np.ndarray:
            return np.where(is_timed_out(rows), NO_ROW, rows) if expires else rows

        latest = np.stack([self._latest(events.side == side) for side in (0, 1)])
        candidates = np.where(
            ~events.is_tombstone[latest] & (latest >= self._latest(self._live)),
            latest,
            NO_ROW,
        )
        self._settle_chains(
            mask_expired(self._before(candidates))[1 - events.side, self._rows]
        )
        waiting_after = np.where(self._waits[candidates], candidates, NO_ROW)

        waiting_before = mask_expired(self._before(waiting_after))
        same_side = waiting_before[events.side, self._rows]
        other_side = waiting_before[1 - events.side, self._rows]
        self.effect = (
            (same_side != NO_ROW) + 2 * (other_side != NO_ROW) + 4 * events.is_tombstone
        )
        self.met = np.where(
            np.where(events.is_tombstone, same_side != NO_ROW, other_side == NO_ROW),
            same_side,
            other_side,
        )
        self.left = mask_expired(waiting_after)
        self.since = np.where(
            is_timed_out(waiting_after), REPORTED_MARKER, events.at[waiting_after]
        )
        unreported = self._before(
            np.where(is_timed_out(waiting_after), NO_ROW, waiting_after)
        )
        self.timed_out = np.where(is_timed_out(unreported), unreported, NO_ROW)

    def _latest(self, mask: np.ndarray) -> np.ndarray:
        """For each event, return the last row of its key selected by ``mask``, up to and including the event itself."""
        latest = np.maximum.accumulate(np.where(mask, self._rows, NO_ROW))
        return np.where(latest >= self._first, latest, NO_ROW)

    def _before(self, state_after: np.ndarray) -> np.ndarray:
        return np.where(self.opens, NO_ROW, np.roll(state_after, 1, axis=-1))

    def _settle_chains(self, opposite: np.ndarray) -> None:
        """Resolve which live records wait. Each waits unless its ``opposite`` candidate does, so chains alternate."""
        events = self._turns
        has_opposite = opposite != NO_ROW
        flags = np.where(
            has_opposite,
            np.where(events.is_waiting[opposite], 0, _WAITS | _REVERSIBLE),
            _WAITS,
        )
        flags = np.where(events.ending == NO_ENDING, flags, events.ending)
        flips = (flags & _WAITS) * self._live
        self._opener = self._latest(self._live & (flags & _REVERSIBLE == 0))
        cumulative_flips = np.cumsum(flips)
        self._waits = events.is_waiting | (
            (cumulative_flips - (cumulative_flips - flips)[self._opener]) % 2 == 1
        )

    def digest(self) -> tuple[np.ndarray, np.ndarray]:
        """Compact one key's new records to at most six rows and ``ending`` flags with the same net effect on any state.

        Only the first live record can match existing state. The last one's flags encode how that match determines
        whether it waits. Of the tombstones before the first and after the last, only the latest per side is needed.
        """
        live_rows = np.flatnonzero(self._live)
        sides = self._turns.side
        flags = np.full(len(self._rows), NO_ENDING)
        first, last = live_rows[[0, -1]] if len(live_rows) else (0, NO_ROW)
        if last > first:
            reversible = self._opener[last] == first
            flags[last] = (
                _WAITS * (self._waits[last] != reversible) + _REVERSIBLE * reversible
            )
        boundary_rows = (self._rows[:first], self._rows[last + 1 :])
        tombstones = [
            rows[sides[rows] == side][-1:] for rows in boundary_rows for side in (0, 1)
        ]
        rows = np.unique(np.concatenate([live_rows[:1], live_rows[-1:], *tombstones]))
        return rows, flags[rows]
