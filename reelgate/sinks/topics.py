"""Serialize rated movies and publish them to the output topic."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    struct,
    to_json,
    unix_millis,
    when,
)

from reelgate.functions.frames import encode_movie_frame
from reelgate.functions.sides import side_to_name
from reelgate.operators.pairing import rated_movies
from reelgate.schemas import ARRIVAL_ORDER, KEY, TOPIC_POSITION
from reelgate.settings import Settings, Topics
from reelgate.sinks.log import LandedLog


def wire_output_columns(topics: Topics) -> dict[str, Column]:
    """Return the key and value columns for a rated movie in the wire format that consumers expect."""
    value = encode_movie_frame(col("title"), col("rating"), topics.output_schema_id)
    return {"key_bytes": col(KEY).cast("binary"), "value_bytes": value}


def json_output_columns() -> dict[str, Column]:
    """Return the key and value columns for a rated movie, with the value serialized as JSON."""
    value = to_json(struct("title", "rating")).cast("binary")
    return {"key_bytes": col(KEY).cast("binary"), "value_bytes": value}


def to_topic_records(
    threshold: int, topics: Topics
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform from decoded records' outcomes to encoded results with the completing record's metadata."""
    columns = wire_output_columns(topics)

    def encode_results(outcomes: DataFrame) -> DataFrame:
        rated_df = rated_movies(outcomes, threshold, "topic", "headers")
        return rated_df.withColumns(columns).select(
            *columns, *TOPIC_POSITION, "ts", "headers"
        )

    return encode_results


def to_kafka_messages(frames: DataFrame) -> DataFrame:
    """Convert encoded results to the schema expected by Spark's Kafka sink.

    The sink cannot set a timestamp and has at-least-once delivery, so two headers are appended to the
    existing ones: the event time in milliseconds, and an ID that consumers can use to deduplicate.
    """

    def make_header(name: str, value: Column) -> Column:
        return struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )

    extra_headers = array(
        make_header("event-time", unix_millis("ts")),
        make_header("result-id", concat_ws("/", *TOPIC_POSITION)),
    )
    return frames.select(
        col("key_bytes").alias("key"),
        col("value_bytes").alias("value"),
        (
            coalesce(concat("headers", extra_headers), extra_headers)
            if "headers" in frames.columns
            else extra_headers
        ).alias("headers"),
    )


def writer_options(settings: Settings) -> dict[str, str]:
    """Build the Kafka sink options, reusing the source cluster and credentials unless ``sink_options`` override them."""
    kafka_options = {
        name: value
        for name, value in settings.source_options.items()
        if name.startswith("kafka.")
    }
    return {**kafka_options, "topic": settings.topics.output, **settings.sink_options}


def send(
    frames: DataFrame,
    order: Sequence[str],
    settings: Settings,
    topic: str | None = None,
) -> None:
    """Write encoded records to a topic, defaulting to the output topic.

    Kafka preserves order only per producer, so each key is written by one task. Null-key records need no ordering.
    """
    null_key_salt = when(isnull("key_bytes"), F.hash(*TOPIC_POSITION))
    sorted_df = frames.repartition("key_bytes", null_key_salt).sortWithinPartitions(
        "key_bytes", *order
    )
    write_messages(
        to_kafka_messages(sorted_df),
        writer_options(settings) | ({"topic": topic} if topic else {}),
    )


def write_messages(messages: DataFrame, options: dict[str, str]) -> None:
    """Write messages to Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package."""
    messages.write.format("kafka").options(**options).save()


def make_batch_sender(
    columns: dict[str, Column],
    settings: Settings,
    log: LandedLog | None,
    writer_id: str,
) -> Callable[[DataFrame, int], None] | None:
    """Return a callback that encodes a micro-batch's results with ``columns`` and sends them, or None without a sink.

    :param writer_id: distinguishes this stream's micro-batches from others in ``log``.
    """
    topics = settings.topics

    def send_results(outcomes: DataFrame, batch_id: int) -> None:
        metadata_columns = [
            name for name in ("arrived_at", "headers") if name in outcomes.columns
        ]
        frames = rated_movies(
            outcomes, settings.threshold, *metadata_columns
        ).withColumns(columns)
        if log:
            log.append(
                writer_id, batch_id, frames, lit(topics.output), topics.partitions
            )
        if settings.sends_to_topic:
            send(
                frames.withColumn("topic", side_to_name(topics)),
                ARRIVAL_ORDER,
                settings,
            )

    return send_results if log or settings.sends_to_topic else None
