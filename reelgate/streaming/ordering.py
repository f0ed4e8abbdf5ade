"""Streaming stages that reorder or deduplicate rows. None of them depends on processing time."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelgate.functions.clock import micros
from reelgate.streaming.bundles import (
    BUNDLE_ROW_DDL,
    KIND_RECORDS,
    to_arrow_table,
    to_bundle_rows,
    unbundle,
)
from reelgate.streaming.processors import ReorderBufferProcessor


def reorder_stream(
    df: DataFrame, order_by: str, max_delay: timedelta, num_groups: int
) -> DataFrame:
    """Buffer rows until no earlier ``order_by`` timestamp can arrive, so that micro-batches follow that order.

    Order is guaranteed for rows that arrive within ``max_delay`` of their timestamp; other rows are emitted on
    arrival. The stream must be watermarked by an ``ArrivalClock``. A row read after the watermark has passed
    its release time is emitted immediately, with ``effect`` set to late. No row is ever dropped.

    :param num_groups: the number of buffer groups. Rows are hashed by partition and offset to avoid hot-key skew.
    """
    if "effect" not in df.columns:
        df = df.withColumn("effect", lit(None).cast("string"))
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def bundle_group(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        records = (
            table.select(arrow_schema.names)
            .cast(arrow_schema)
            .append_column("due", table["due"])
        )
        return to_arrow_table(
            to_bundle_rows(key[0].as_py(), None, KIND_RECORDS, records)
        )

    release_time = greatest(
        unix_micros(order_by) + micros(max_delay), unix_micros("arrived_at")
    )
    return (
        df.withColumns(
            {
                "due": release_time,
                "group": expr(
                    f"pmod(xxhash64(partition_no, log_offset), {num_groups})"
                ),
            }
        )
        .groupBy("group")
        .applyInArrow(bundle_group, BUNDLE_ROW_DDL)
        .groupBy("key_group")
        .transformWithState(
            ReorderBufferProcessor(),
            BUNDLE_ROW_DDL,
            outputMode="append",
            timeMode="eventTime",
        )
        .mapInArrow(lambda batches: unbundle(batches, arrow_schema), schema)
    )


def first_seen(
    df: DataFrame, dedup_keys: Sequence[str], order_by: Sequence[str], num_groups: int
) -> DataFrame:
    """Deduplicate on ``dedup_keys``, keeping the first row regardless of how far apart duplicates are read.

    The state is one SHA-256 hash per key. ``dropDuplicates`` keeps an arbitrary row within a micro-batch, so all
    but the first by ``order_by`` are removed beforehand: in each task, then in ``num_groups`` hash groups.
    """
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    hashed_df = df.withColumn(
        "digest", unhex(sha2(to_json(struct(*dedup_keys), json_options), 256))
    )
    bucketed_df = hashed_df.withColumn(
        "group", pmod(xxhash64("digest"), lit(num_groups))
    )
    arrow_schema = to_arrow_schema(bucketed_df.schema)

    def keep_first_per_key(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by([(name, "ascending") for name in order_by])
        key_indices = (
            sorted_table["digest"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        return sorted_table.take(np.unique(key_indices, return_index=True)[1]).cast(
            arrow_schema
        )

    locally_deduped_df = bucketed_df.mapInArrow(
        lambda batches: (
            result
            for batch in batches
            for result in keep_first_per_key(pa.table(batch)).to_batches()
        ),
        bucketed_df.schema,
    )
    batch_deduped_df = locally_deduped_df.groupBy("group").applyInArrow(
        keep_first_per_key, bucketed_df.schema
    )
    return batch_deduped_df.dropDuplicates(["digest"]).select(*df.columns)
