"""A Parquet-backed topic log for deployments without a broker."""

import json
import uuid
from collections import Counter
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    pmod,
    try_element_at,
)
from pyspark.sql.types import StructType

from reelgate.functions.routing import home_partition
from reelgate.operators.sequences import Sequences, running_count
from reelgate.schemas import HEADERS, POSITION, TABLE_SCHEMAS, to_ddl
from reelgate.sinks.tables import BatchLog
from reelgate.storage import Folder, cached, materialize, create_workspace

# Lineage columns: the position of the input record that produced each log record.
SOURCE_FIELDS = {
    "source_side": "string",
    "source_partition": "int",
    "source_offset": "bigint",
}

_LOG_SCHEMA = TABLE_SCHEMAS["wire_records"] | SOURCE_FIELDS
_PARTITION_COLUMNS = ("topic", "partition_no")
_EARLIER = "earlier"


class LandedLog:
    """A log of encoded records by topic, partition and offset. Jobs can read the folder as their ``wire_records``.

    Input rows are *frames*: ``key_bytes``, ``value_bytes``, ``ts``, ``arrived_at``, optional ``headers``, and the
    position of the source record. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self._batches = BatchLog(folder)

    def read(self) -> DataFrame:
        return self._batches.read(StructType.fromDDL(to_ddl(_LOG_SCHEMA)))

    def begin_with(self, topic: str, records: DataFrame) -> None:
        """Backfill a topic's history at its original offsets. Applies only once and must precede any append."""
        if self._batches.has(f"{_EARLIER}-{topic}", 0) or records.isEmpty():
            return
        if not self.read().filter(col("topic") == topic).isEmpty():
            raise ValueError(
                f"the log of {topic} was begun without that topic's earlier records"
            )
        null_source_columns = {
            name: lit(None).cast(data_type) for name, data_type in SOURCE_FIELDS.items()
        }
        backfill_df = records.withColumns(
            {"topic": lit(topic), **null_source_columns}
        ).select(*_LOG_SCHEMA)
        self._batches.append(f"{_EARLIER}-{topic}", 0, backfill_df.distinct())

    def append(
        self,
        writer_id: str,
        batch_id: int,
        frames: DataFrame,
        topic: Column,
        num_partitions: int,
    ) -> None:
        """Append a writer's batch idempotently, assigning each partition's next offsets in arrival order.

        Records are partitioned by key, with null keys spread out. Large partitions get their offsets in parallel.
        """
        if not self._batches.has(writer_id, batch_id):
            with cached(
                _assign_partitions(
                    frames,
                    topic,
                    home_partition(col("key_bytes"), num_partitions),
                    num_partitions,
                )
            ) as routed_df:
                self._add(writer_id, batch_id, routed_df)

    def append_missing(
        self, frames: DataFrame, topic: Column, num_partitions: int
    ) -> None:
        """Append only the frames not already in the topic, so that batch job reruns are idempotent.

        :param frames: must be materialized, as it is read several times. ``out_partition`` holds each key's partition.
        """
        new_df = _assign_partitions(frames, topic, col("out_partition"), num_partitions)
        workspace = create_workspace(frames.sparkSession, "missing")
        try:
            if self._next_offsets:
                new_df = materialize(
                    new_df.join(self.read(), ["topic", *SOURCE_FIELDS, "ts"], "anti"),
                    workspace,
                )
            self._add(f"load-{uuid.uuid4().hex}", 0, new_df)
        finally:
            workspace.remove()

    @cached_property
    def _next_offsets(self) -> Counter:
        """The next offset for each partition, cached so that the table is scanned only once per run."""
        return Counter(
            dict(
                self.read()
                .groupBy(_partition_name())
                .agg(F.max("log_offset") + 1)
                .collect()
            )
        )

    def _add(self, writer_id: str, batch_id: int, routed_df: DataFrame) -> None:
        start_offsets = from_json(
            lit(json.dumps(self._next_offsets)), "map<string,long>"
        )
        offset = coalesce(
            try_element_at(start_offsets, _partition_name()), lit(0)
        ) + col("earlier")
        partition_counts = dict(routed_df.groupBy(_partition_name()).count().collect())
        indexed_df = (
            Sequences.of(routed_df, _PARTITION_COLUMNS, ["arrived_at", *SOURCE_FIELDS])
            .scan(earlier=running_count(lit(True)))
            .rows
        )
        self._batches.append(
            writer_id,
            batch_id,
            indexed_df.withColumn("log_offset", offset).select(*_LOG_SCHEMA),
        )
        self._next_offsets.update(partition_counts)


def _partition_name() -> Column:
    return concat_ws("/", *_PARTITION_COLUMNS)


def _assign_partitions(
    frames: DataFrame, topic: Column, key_partition: Column, num_partitions: int
) -> DataFrame:
    fallback_partition = pmod(F.hash(*POSITION), lit(num_partitions))
    return frames.select(
        topic.alias("topic"),
        coalesce(key_partition, fallback_partition).alias("partition_no"),
        "key_bytes",
        "value_bytes",
        "ts",
        "arrived_at",
        (
            "headers"
            if "headers" in frames.columns
            else lit(None).cast(HEADERS["headers"]).alias("headers")
        ),
        *(
            col(name).alias(alias)
            for name, alias in zip(POSITION, SOURCE_FIELDS, strict=True)
        ),
    )
