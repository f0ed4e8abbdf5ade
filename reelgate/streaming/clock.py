"""A stream's arrival clock: the arrival time up to which both inputs have been read.

The clock is the query's watermark. Spark tracks watermarks and timers in milliseconds, but wait times need
microsecond precision, so the clock uses *ticks*: each microsecond is encoded as one millisecond.
"""

import json
import uuid
from datetime import timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    rand,
    timestamp_millis,
    unix_micros,
    unix_millis,
)

from reelgate.functions.clock import micros
from reelgate.schemas import SIDES
from reelgate.storage import Folder

# The latest time that can be encoded as a tick, in the year 2255. A later heartbeat signals the end of input.
MAX_WATERMARK_MS = 9 * 10**15


def _to_tick_timestamp(epoch_micros: Column) -> Column:
    return timestamp_millis(
        greatest(lit(1), least(epoch_micros, lit(MAX_WATERMARK_MS)))
    ).alias("tick")


class ArrivalClock:
    """A watermark that tracks the slowest input. Heartbeats advance it when an input is idle or has ended.

    Times are microseconds since the Unix epoch.
    """

    def __init__(
        self,
        heartbeat_dir: Folder,
        skew: timedelta = timedelta(0),
        by_partition: bool = False,
    ):
        """
        :param skew: how far out of arrival order each input may be read.
        :param by_partition: limit each side's progress to the slowest partition read in the micro-batch.
        """
        self._heartbeats = heartbeat_dir
        self._skew = skew
        self._by_partition = by_partition

    def beat(self, epoch_micros: int) -> None:
        """Write a heartbeat declaring that every record arriving before ``epoch_micros`` has been landed."""
        self._heartbeats.write_text(
            f"{uuid.uuid4().hex}.json", json.dumps({"instant": epoch_micros})
        )

    @cached_property
    def _beats(self) -> DataFrame:
        return self._heartbeats.spark.readStream.schema("instant bigint").json(
            self._heartbeats.create().path
        )

    def pace(self, df: DataFrame, records: DataFrame) -> DataFrame:
        """Return the rows of ``df``, with the watermark at the last tick complete for both sides of ``records``.

        Spark uses the minimum of a query's watermarks. Each side adds one through a branch that emits no rows.
        """
        arrivals = records.select(
            "side", "partition_no", unix_micros("arrived_at").alias("instant")
        )
        for side in SIDES:
            side_df = arrivals.filter(col("side") == side)
            side_df = (
                _slowest_partition_time(side_df) if self._by_partition else side_df
            )
            times_df = (
                side_df.select(col("instant") - micros(self._skew))
                .union(self._beats)
                .toDF("instant")
            )
            watermarked_df = times_df.select(
                _to_tick_timestamp(col("instant") - 1)
            ).withWatermark("tick", "0 milliseconds")
            # A nondeterministic predicate stops Spark from pushing this filter, or any later one, below the watermark.
            always_false = rand() >= unix_millis("tick")
            df = df.unionByName(
                watermarked_df.filter(always_false).select(), allowMissingColumns=True
            )
        return df


def _slowest_partition_time(arrivals: DataFrame) -> DataFrame:
    """Return the minimum of one side's per-partition maximum ``instant`` values in each micro-batch."""

    def max_per_partition(table: pa.Table) -> pa.Table:
        return (
            table.group_by(["side", "partition_no"])
            .aggregate([("instant", "max")])
            .rename_columns(table.column_names)
        )

    def min_across_partitions(table: pa.Table) -> pa.Table:
        return (
            max_per_partition(table).sort_by("instant").select(["instant"]).slice(0, 1)
        )

    preaggregated_df = arrivals.mapInArrow(
        lambda batches: (
            result
            for batch in batches
            for result in max_per_partition(pa.table(batch)).to_batches()
        ),
        arrivals.schema.toNullable(),
    )
    return preaggregated_df.groupBy("side").applyInArrow(
        min_across_partitions, "instant long"
    )
