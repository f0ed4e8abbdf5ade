"""Read the input topics directly from Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from reelgate.functions.text import decode_utf8
from reelgate.schemas import KEY, TABLE_SCHEMAS
from reelgate.settings import Topics


def stream_topics(
    spark: SparkSession, topics: Topics, options: Mapping[str, str]
) -> DataFrame:
    return (
        spark.readStream.format("kafka")
        .options(**reader_options(topics, options))
        .load()
    )


def reader_options(topics: Topics, options: Mapping[str, str]) -> dict[str, str]:
    """Build options to read both topics with headers, from the checkpoint or else the earliest committed record."""
    return {
        "subscribe": f"{topics.movies},{topics.ratings}",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "kafka.isolation.level": "read_committed",
        **options,
    }


def to_landing_schema(messages: DataFrame, table_name: str) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``wire_records`` or ``json_records`` schema.

    The message timestamp is the event time and may be out of order. Arrival time is the running maximum timestamp
    per partition within the micro-batch, so that each partition's records are always paired in offset order.
    """
    columns = {
        "partition_no": col("partition"),
        "log_offset": col("offset"),
        "ts": col("timestamp"),
        "arrived_at": col("timestamp"),
        "key_bytes": col("key"),
        "value_bytes": col("value"),
        KEY: decode_utf8(col("key")),
        "value_json": decode_utf8(col("value")),
    }
    landing_df = messages.withColumns(columns).select(*TABLE_SCHEMAS[table_name])
    schema = to_arrow_schema(landing_df.schema)

    def assign_arrival_times(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("log_offset")
        running_max_ts = pc.cumulative_max(partition["ts"].cast(pa.int64()))
        return partition.set_column(
            schema.get_field_index("arrived_at"), "arrived_at", running_max_ts
        ).cast(schema)

    return landing_df.groupBy("topic", "partition_no").applyInArrow(
        assign_arrival_times, landing_df.schema
    )
