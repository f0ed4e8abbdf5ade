"""Input feeds for streaming jobs: live sources, or bounded reads of landed tables."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from reelgate.functions.clock import to_epoch_micros, micros
from reelgate.operators.slicing import (
    HotKeySlicing,
    plan_hot_key_slicing,
    estimate_input_bytes,
    min_hot_rows,
)
from reelgate.schemas import KEY, POSITION
from reelgate.session import get_shuffle_partitions
from reelgate.sources.replay import Replay, Timeline
from reelgate.sources.tables import stream_table
from reelgate.storage import Folder
from reelgate.streaming.clock import MAX_WATERMARK_MS, ArrivalClock
from reelgate.streaming.pairing import Layout

# Use enough key groups to distribute them roughly evenly across partitions.
_GROUPS_PER_PARTITION = 4
_MAX_SALT_BUCKETS = 32
# A Python worker holds one key group's rows of a micro-batch in memory, so larger micro-batches need more groups.
_ROWS_PER_GROUP, _BYTES_PER_GROUP = 8_000, 2 << 20

# Replay steps and partitions are sized from the input tables.
_MIN_STEPS = 2
_STEP_ROWS_PER_PARTITION = 1_000_000
_STEP_BYTES_PER_PARTITION = 128 << 20
_MIN_ROWS_PER_PARTITION = 5_000
_ROWS_PER_BUNDLE = 100_000


@dataclass
class Feed:
    """An input stream and the metadata needed to run a query on it.

    :param order_by: the timestamp column that orders rows for pairing; None if they are not paired.
    :param partitions: the number of state partitions for a new checkpoint.
    :param ends: whether the job stops once all input has been read.
    """

    rows: DataFrame
    order_by: str | None
    clock: ArrivalClock
    partitions: int
    layout: Layout
    ends: bool

    def advance(self, until: datetime | None = None) -> None:
        """Called before the first micro-batch and at the end of each micro-batch."""

    def close(self) -> None:
        """Called once the job has finished successfully."""


def create_live_feed(
    rows: DataFrame,
    order_by: str | None,
    clock: ArrivalClock,
    slice_length: timedelta,
    ends: bool,
) -> Feed:
    """Create a feed from live sources. Hot keys are not known in advance, so all keys are salted by time slice."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    slice_col = (
        _time_slice(order_by, micros(slice_length))
        if order_by and slice_length
        else None
    )
    layout = Layout(
        _GROUPS_PER_PARTITION * num_partitions,
        slice_col,
        min(num_partitions, _MAX_SALT_BUCKETS),
    )
    return Feed(rows, order_by, clock, num_partitions, layout, ends)


def plan_landed_layout(
    tables: Mapping[str, DataFrame],
    combine: Callable[..., DataFrame],
    order_by: str,
    num_partitions: int,
) -> Layout:
    """Plan the layout for tables that are read in place and may therefore arrive in a single micro-batch."""
    timeline = Timeline.of(list(tables.values()))
    slice_col = _build_slice_column(
        timeline, order_by, _plan_hot_key_slicing(tables, combine, timeline, order_by)
    )
    return Layout(
        _choose_key_group_count(
            timeline.rows, _estimate_row_bytes(tables, timeline), num_partitions
        ),
        slice_col,
    )


class ReplayFeed(Feed):
    """Replays landed tables in arrival order, with partitioning based on their size and hot keys."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        combine: Callable[..., DataFrame],
        order_by: str | None,
        clock: ArrivalClock,
        staging_dir: Folder,
        *,
        drain: bool = False,
        pauses: Sequence[datetime] = (),
        resumable: bool = True,
    ):
        """
        :param combine: builds the feed's DataFrame from the tables; must accept both batch and streaming inputs.
        :param staging_dir: where the replay stages its copy of the tables.
        :param drain: advance the watermark to its maximum at the end, instead of stopping at the last arrival.
        :param pauses: timestamps at which a run may stop.
        :param resumable: whether a later run can reuse ``staging_dir`` and ingest newly landed data.
        """
        self._replay = Replay(staging_dir)
        timeline = Timeline.of(list(tables.values()))
        num_partitions = _choose_partition_count(timeline.rows, staging_dir.spark)
        slicing = _plan_hot_key_slicing(tables, combine, timeline, order_by)
        if slicing and slicing.flooded:
            # A stream cannot deduplicate before its first shuffle, so deduplicate heavily repeated input before staging.
            tables = {name: table.distinct() for name, table in tables.items()}

        row_bytes = _estimate_row_bytes(tables, timeline)
        step_rows = min(_STEP_ROWS_PER_PARTITION, _STEP_BYTES_PER_PARTITION / row_bytes)
        batch_rows = max(
            min(num_partitions * step_rows, timeline.rows / _MIN_STEPS),
            timeline.most_at_once,
        )
        layout = Layout(
            _choose_key_group_count(batch_rows, row_bytes, num_partitions),
            _build_slice_column(timeline, order_by, slicing),
        )
        if not self._replay.is_new:
            tables = {
                name: self._replay.unseen(name, table) for name, table in tables.items()
            }
            timeline = Timeline.of(list(tables.values()))
        if timeline.rows:
            num_steps = math.ceil(timeline.rows / num_partitions / step_rows)
            num_steps = max(
                num_steps, _MIN_STEPS if self._replay.is_new and not pauses else 1
            )
            boundaries = sorted(
                [*timeline.cuts(num_steps), *map(to_epoch_micros, pauses)]
            )
            self._replay.add(tables, boundaries, timeline.end, remember=resumable)
        self._last_beat: int | None = (
            MAX_WATERMARK_MS + 1 if drain else self._replay.end
        )
        streams = (
            stream_table(self._replay.landing(name), dict(table.dtypes))
            for name, table in tables.items()
        )
        super().__init__(
            combine(*streams), order_by, clock, num_partitions, layout, ends=True
        )

    def advance(self, until: datetime | None = None) -> None:
        if self._last_beat is not None and not self._replay.release(
            until and to_epoch_micros(until)
        ):
            self.clock.beat(self._last_beat)
            self._last_beat = None

    def close(self) -> None:
        self._replay.discard()


def _choose_partition_count(rows: int, spark: SparkSession) -> int:
    """Return the shuffle partition count, reduced if the input is too small to justify a state store for each."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_PARTITION
    )
    return min(
        max(1, usable_cores, rows // _STEP_ROWS_PER_PARTITION),
        get_shuffle_partitions(spark),
    )


def _estimate_row_bytes(tables: Mapping[str, DataFrame], timeline: Timeline) -> float:
    return (1 + sum(map(estimate_input_bytes, tables.values()))) / (1 + timeline.rows)


def _choose_key_group_count(
    batch_rows: float, row_bytes: float, num_partitions: int
) -> int:
    """Return the number of key groups needed to keep each group small for a micro-batch of this size."""
    rows_per_group = max(1, min(_ROWS_PER_GROUP, _BYTES_PER_GROUP / row_bytes))
    return max(
        _GROUPS_PER_PARTITION * num_partitions, math.ceil(batch_rows / rows_per_group)
    )


def _plan_hot_key_slicing(
    tables: Mapping[str, DataFrame],
    combine: Callable[..., DataFrame],
    timeline: Timeline,
    order_by: str | None,
) -> HotKeySlicing | None:
    if not order_by or timeline.rows <= min_hot_rows(
        next(iter(tables.values())).sparkSession
    ):
        return None
    return plan_hot_key_slicing(
        combine(*tables.values()),
        [KEY],
        [order_by, *POSITION],
        max_task_rows=_ROWS_PER_BUNDLE,
    )


def _build_slice_column(
    timeline: Timeline, order_by: str | None, slicing: HotKeySlicing | None
) -> Column | None:
    """Build a column that splits hot keys into slices small enough for a Python worker."""

    def slice_by_time(num_slices: int) -> Column:
        return (
            _time_slice(order_by, timeline.span // num_slices + 1)
            if num_slices > 1
            else lit(0)
        )

    if not slicing:
        return None
    if slicing.uncut_rows <= _ROWS_PER_BUNDLE:
        return slicing.part
    # The number of sampled boundaries is capped, so very large inputs also need their keys split by time.
    hot_key_slice = slicing.part + slice_by_time(
        math.ceil(timeline.rows / _ROWS_PER_BUNDLE)
    )
    return coalesce(
        hot_key_slice, slice_by_time(math.ceil(slicing.uncut_rows / _ROWS_PER_BUNDLE))
    )


def _time_slice(timestamp: str, length: int) -> Column:
    return expr(f"unix_micros({timestamp}) div {length}")
