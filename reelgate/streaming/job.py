"""Shared building blocks for streaming jobs: input feeds, pairing and exactly-once outputs."""

import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgate.effects import EXPIRED, LATE, REJECTED
from reelgate.functions.clock import micros
from reelgate.job import Job
from reelgate.operators.pairing import fail_on_rejects
from reelgate.schemas import (
    ARRIVAL_ORDER,
    KEY,
    POSITION,
    TABLE_SCHEMAS,
    WAITING_SCHEMA,
    WRITTEN_IN_COLUMN,
)
from reelgate.settings import KAFKA, REPLAY
from reelgate.sinks.keyed import KeyedTable, open_table
from reelgate.sinks.tables import BatchLog
from reelgate.sources import kafka
from reelgate.sources.records import INPUT_TABLES, union_inputs
from reelgate.sources.tables import (
    validate_landed_files,
    read_landed_snapshot,
    stream_table,
)
from reelgate.storage import Folder, cached
from reelgate.streaming.clock import ArrivalClock
from reelgate.streaming.feeds import (
    Feed,
    ReplayFeed,
    plan_landed_layout,
    create_live_feed,
)
from reelgate.streaming.metrics import (
    ProgressLog,
    observe_input_counts,
    observe_output_counts,
)
from reelgate.streaming.ordering import reorder_stream
from reelgate.streaming.pairing import pair_stream
from reelgate.streaming.rooms import Timeout
from reelgate.streaming.runner import run_query

View = Callable[[DataFrame], DataFrame]

# A Python worker holds one key group's entire initial state in memory.
_RESTORED_PER_GROUP = 50_000


class StreamJob(Job):
    """A single run of a streaming job, which resumes from its checkpoint if one exists."""

    @cached_property
    def checkpoint(self) -> Folder:
        return (
            Folder(self.spark, self.settings.checkpoint)
            if self.settings.checkpoint
            else self.output / "checkpoint"
        )

    @property
    def metrics(self) -> Folder:
        return self.output / "metrics"

    @cached_property
    def stream_id(self) -> str:
        """A unique ID for this checkpoint's batches, sorting after those of earlier checkpoints on the same output."""
        streams_dir = self.output / "streams"
        stream_id = _get_or_persist_value(
            self.checkpoint,
            "stream-id",
            f"s{len(streams_dir.names()):04d}-{uuid.uuid4().hex[:8]}",
        )
        _get_or_persist_value(streams_dir, stream_id, self.checkpoint.path)
        return stream_id

    @contextmanager
    def feed(
        self,
        tables: Sequence[str] = tuple(INPUT_TABLES.values()),
        combine: Callable[..., DataFrame] = union_inputs,
        *,
        order_by: str | None = "arrived_at",
        any_order: bool = False,
        headers: bool = False,
        since: datetime | None = None,
        given: Mapping[str, DataFrame] | None = None,
        **replay_options,
    ) -> Iterator[Feed]:
        """Open the input tables as a single stream from the configured source.

        :param combine: builds the stream's DataFrame from the tables.
        :param order_by: the timestamp column that orders rows for pairing; None if they are not paired.
        :param any_order: the job does not need arrival order, so landed tables are read in place.
        :param headers: whether the job needs the records' headers.
        :param since: filter out records that arrived before this timestamp.
        :param given: DataFrames that override the landed tables of the same name during a replay.
        :param replay_options: see ``ReplayFeed``. Ignored for live sources.
        """
        settings = self.settings

        def prune_input(df: DataFrame) -> DataFrame:
            df = df if headers else df.drop("headers")
            return df if since is None else df.filter(col("arrived_at") >= since)

        is_live = settings.source != REPLAY
        clock = ArrivalClock(
            self.checkpoint / "heartbeats",
            settings.clock_skew if is_live else timedelta(0),
            is_live,
        )
        if is_live or any_order:
            input_df = combine(*(prune_input(self._stream(name)) for name in tables))
            feed = create_live_feed(
                input_df, order_by, clock, settings.slice_length, ends=not is_live
            )
            if order_by and not is_live:
                landed_tables = {
                    name: read_landed_snapshot(
                        Folder(self.spark, self.path(name)),
                        TABLE_SCHEMAS[name],
                        settings.source_options,
                    )
                    for name in tables
                }
                feed.layout = plan_landed_layout(
                    landed_tables, combine, order_by, feed.partitions
                )
        else:
            landed_tables = {
                name: prune_input(
                    given[name] if given and name in given else self.table(name)
                )
                for name in tables
            }
            drain = self._holding_time(order_by) is not None
            options = {
                "drain": drain,
                "resumable": bool(settings.output or settings.checkpoint),
                **replay_options,
            }
            feed = ReplayFeed(
                landed_tables,
                combine,
                order_by,
                clock,
                self.checkpoint / "replay",
                **options,
            )
        yield feed
        feed.close()

    def _stream(self, table: str) -> DataFrame:
        settings = self.settings
        is_registry = table == "registry_schemas"
        if settings.source != KAFKA or is_registry:
            landing_dir = Folder(self.spark, self.path(table))
            validate_landed_files(landing_dir, TABLE_SCHEMAS[table])
            return stream_table(
                landing_dir,
                TABLE_SCHEMAS[table],
                None if is_registry else settings.source_options,
            )
        if "topic" not in TABLE_SCHEMAS[table]:
            raise ValueError(
                f"{table} cannot be read from Kafka; use a job that decodes bytes or JSON"
            )
        return kafka.to_landing_schema(
            kafka.stream_topics(self.spark, settings.topics, settings.source_options),
            table,
        )

    def _holding_time(self, order_by: str | None) -> timedelta | None:
        """Return how long past its timestamp a record is buffered for reordering; None if reordering is disabled."""
        if order_by == "ts":
            return self.settings.max_delay
        return timedelta(0) if self.settings.align else None

    def pair_stream(
        self,
        feed: Feed,
        effects: Collection[str],
        records: DataFrame | None = None,
        *,
        keep: Sequence[str] | None = None,
        timeout: Timeout | None = None,
        waiting: DataFrame | None = None,
    ) -> DataFrame:
        """Pair the feed's rows, or ``records`` derived from them, according to the job settings.

        :param keep: the columns to select in addition to those required for pairing; None keeps all columns.
        """
        settings = self.settings
        reorder_delay = self._holding_time(feed.order_by)
        if settings.wait_limit is not None:
            if timeout or feed.order_by != "arrived_at":
                raise ValueError("this job cannot be run with a wait limit")
            timeout = Timeout(EXPIRED, micros(settings.wait_limit))
        if waiting is None and settings.start_from:
            waiting = open_table(Folder(self.spark, settings.start_from))

        records = observe_input_counts(feed.rows if records is None else records)
        if keep is not None:
            records = records.select(
                KEY, *ARRIVAL_ORDER, "is_tombstone", "score", *keep
            )
        if settings.source != KAFKA and not isinstance(feed, ReplayFeed):
            # Files land in any order and rows can be redelivered at any time, so deduplicate without a watermark.
            records = records.dropDuplicates(list(POSITION))
        if timeout or reorder_delay is not None:
            records = feed.clock.pace(records, feed.rows)

        num_key_groups = self._key_groups(feed, waiting)
        if reorder_delay is not None:
            records = reorder_stream(
                records, feed.order_by, reorder_delay, num_key_groups
            )
            effects = {*effects, LATE}
        outcomes = pair_stream(
            records,
            replace(feed.layout, key_groups=num_key_groups),
            {*effects, REJECTED} if settings.strict else effects,
            stores=settings.stores,
            clock=feed.order_by,
            timeout=timeout,
            waiting=waiting,
            ordered=isinstance(feed, ReplayFeed),
        )
        return observe_output_counts(
            fail_on_rejects(outcomes) if settings.strict else outcomes,
            settings.threshold,
        )

    def _key_groups(self, feed: Feed, waiting: DataFrame | None) -> int:
        """Return the checkpoint's key group count. By default, a new one is sized for its feed and initial state."""
        num_groups = self.checkpoint.read_text("key-groups") or self.settings.key_groups
        if not num_groups:
            restored_count = 0 if waiting is None else waiting.count()
            num_groups = max(
                feed.layout.key_groups, math.ceil(restored_count / _RESTORED_PER_GROUP)
            )
        return int(
            _get_or_persist_value(self.checkpoint, "key-groups", str(num_groups))
        )

    def each_batch(
        self,
        feed: Feed,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        until: datetime | None = None,
    ) -> None:
        """Run a query that calls ``write_batch`` for each micro-batch. After a crash, the last batch is retried.

        :param until: the replay pause point at which this run stops.
        """

        def write_and_advance(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            feed.advance(until)

        feed.advance(until)
        writer = (
            rows.writeStream.queryName(
                self.settings.job_name or f"reelgate-{self.stream_id}"
            )
            .option("checkpointLocation", self.checkpoint.path)
            .outputMode(mode)
            .foreachBatch(write_and_advance)
        )
        run_query(
            writer, feed, self.settings.commit_interval, ProgressLog(self.metrics)
        )

    def append(
        self,
        feed: Feed,
        rows: DataFrame,
        outputs: Mapping[str, View],
        *,
        then: Callable[[DataFrame, int], None] | None = None,
        **options,
    ) -> DataFrame:
        """Append a view of the rows to each output table, exactly once, and return the first table.

        The views also receive ``WRITTEN_IN_COLUMN``. A job that reorders records also writes a ``late_records`` table.

        :param then: a callback invoked with each micro-batch and its ID after the tables have been written.
        :param options: see ``each_batch``.
        """
        if feed.order_by and self._holding_time(feed.order_by) is not None:
            outputs = {**outputs, "late_records": _select_late_records}
        batch_logs = {name: BatchLog(self.output / name) for name in outputs}
        stream_id = self.stream_id

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if then or len(outputs) > 1 else nullcontext():
                tagged_df = batch_df.withColumn(
                    WRITTEN_IN_COLUMN, lit(f"{stream_id}-{batch_id:010d}")
                )
                for name, view in outputs.items():
                    batch_logs[name].append(stream_id, batch_id, view(tagged_df))
                if then:
                    then(batch_df, batch_id)

        self.each_batch(feed, rows, append_batch, **options)
        name, view = next(iter(outputs.items()))
        return batch_logs[name].read(
            view(rows.withColumn(WRITTEN_IN_COLUMN, lit(""))).schema
        )

    def upsert(
        self, feed: Feed, aggregated_df: DataFrame, table: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the changed rows of a streaming aggregation into an output table, and return the table."""
        target = self.keyed_table(table, aggregated_df.schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not target.merge(batch_id, batch_df):
                # This batch was already merged, but it must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()

        self.each_batch(feed, aggregated_df, upsert_batch, "update")
        return target.read()

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return an output table versioned by this checkpoint's micro-batch IDs."""
        folder = self.output / name
        if _get_or_persist_value(folder, "stream-id", self.stream_id) != self.stream_id:
            raise ValueError(f"{folder.path} was written from another checkpoint")
        return KeyedTable(folder, schema, keys)


def _select_late_records(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(col("effect") == LATE).select(
        *(name for name in WAITING_SCHEMA if name in outcomes.columns)
    )


def _get_or_persist_value(folder: Folder, name: str, value: str) -> str:
    """Return the value stored under ``name`` in the folder, or persist and return ``value`` if there is none."""
    saved = folder.read_text(name)
    if saved is None:
        folder.write_text(name, value)
    return value if saved is None else saved
