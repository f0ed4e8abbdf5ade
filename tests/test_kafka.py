"""Tests for the Kafka source and sink that run without a broker."""

from datetime import UTC, datetime

from reelgate.operators.pairing import pair, rated_movies
from reelgate.schemas import HEADERS, TABLE_SCHEMAS, to_ddl
from reelgate.settings import Settings, Topics
from reelgate.sinks.topics import to_kafka_messages, to_topic_records, writer_options
from reelgate.sources.json_values import decode_json
from reelgate.sources.kafka import to_landing_schema, reader_options
from reelgate.sources.wire import decode_wire
from tests.support.awkward import REGISTRY
from tests.support.formats import encode_frame, encode_movie_frame, text, encode_varint

TOPICS = Topics(movies="films", ratings="scores", output="approved")
MESSAGE_SCHEMA = f"topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp, {to_ddl(HEADERS)}"


def test_options_set_topics_and_earliest_starting_offsets():
    # Placeholder broker address for tests.
    source_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "1000",
    }
    read_options = reader_options(TOPICS, source_options)
    assert (read_options["subscribe"], read_options["startingOffsets"]) == (
        "films,scores",
        "earliest",
    )
    assert source_options.items() <= read_options.items()
    write_options = writer_options(
        Settings(topics=TOPICS, source_options=source_options)
    )
    assert write_options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "approved",
    }


def test_messages_are_decoded_paired_and_encoded(spark):
    timestamp = datetime.fromtimestamp(5, UTC)
    rows = [
        ("films", b"k", encode_movie_frame("Überfahrt", None), 2, 10, timestamp, None),
        (
            "scores",
            b"k",
            encode_frame(2, text("k"), encode_varint(77)),
            2,
            4,
            timestamp,
            [("trace", b"t")],
        ),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert all(
        dict(to_landing_schema(messages_df, name).dtypes) == TABLE_SCHEMAS[name]
        for name in ("wire_records", "json_records")
    )

    records_df = decode_wire(
        to_landing_schema(messages_df, "wire_records"),
        spark.createDataFrame(REGISTRY),
        TOPICS,
    )
    [message] = to_kafka_messages(
        pair(records_df).rows.transform(to_topic_records(50, TOPICS))
    ).collect()
    assert (message.key, message.value) == (b"k", encode_movie_frame("Überfahrt", 77))
    assert list(map(tuple, message.headers)) == [
        ("trace", b"t"),
        ("event-time", b"5000"),
        ("result-id", b"scores/2/4"),
    ]


def test_partition_is_paired_in_offset_order_despite_out_of_order_timestamps(spark):
    messages = [("films", 1, 10, '{"title":"old"}'), ("films", 2, 5, '{"title":"new"}')]
    messages += [("scores", 1, 20, '{"movieId":"k","score":90}')]
    rows = [
        (
            topic,
            b"k",
            value.encode(),
            0,
            offset,
            datetime.fromtimestamp(epoch_seconds, UTC),
            None,
        )
        for topic, offset, epoch_seconds, value in messages
    ]
    records_df = decode_json(
        to_landing_schema(spark.createDataFrame(rows, MESSAGE_SCHEMA), "json_records"),
        TOPICS,
    )
    assert [row.title for row in rated_movies(pair(records_df).rows, 50).collect()] == [
        "new"
    ]
