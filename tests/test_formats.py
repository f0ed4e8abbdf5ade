"""Tests for decoding, encoding and partition routing against row-by-row reference implementations."""

import json
from collections import Counter, defaultdict
from pyspark.sql.functions import col

from reelgate.functions.routing import murmur2
from reelgate.plans import backfill, health, ingest
from reelgate.schemas import MOVIE, RATING
from reelgate.settings import Settings
from tests.support import formats
from tests.support.brute_force import distinct, published
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import (
    decode_json_table,
    decode_wire_table,
    encode_frame,
    encode_movie_frame,
    make_registry_entry,
    text,
    encode_varint,
)
from tests.support.tables import (
    HOUR,
    make_log_record,
    select_columns,
    read_records,
    write_tables,
)

# Placeholder broker address for tests.
SINK_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092"}


def with_encoded_bytes(results):
    return [
        {
            **row,
            "key_bytes": row["movie_key"].encode(),
            "value_bytes": encode_movie_frame(row["title"], row["rating"]),
        }
        for row in results
    ]


def test_every_wire_record_is_either_decoded_or_quarantined(spark, data_dir):
    records = decode_wire_table(data_dir)
    decoded_df = ingest.decode_wire_records(spark, data_dir)
    quarantined_df = ingest.quarantine_wire_records(spark, data_dir)
    assert_same_rows(
        decoded_df,
        select_columns(
            (row for row in records if not row["reason"]), decoded_df.columns
        ),
    )
    assert_same_rows(
        quarantined_df,
        select_columns(
            (row for row in records if row["reason"]), quarantined_df.columns
        ),
    )


def test_skips_unused_fields_of_any_avro_type(spark, tmp_path):
    recursive_schema = {
        "type": "record",
        "name": "Link",
        "fields": [{"name": "next", "type": ["null", "films.Link"]}],
    }
    registry = [
        make_registry_entry(
            1,
            "Movie",
            cast={"type": "array", "items": "string"},
            marks={"type": "map", "values": "float"},
            genre={"type": "enum", "name": "Genre", "symbols": ["A", "B"]},
            code={"type": "fixed", "name": "Code", "size": 2},
            chain=recursive_schema | {"namespace": "films"},
            title={"type": "string", "avro.java.string": "String"},
        ),
        make_registry_entry(2, "Movie", title="string", sequel="Undefined"),
        {"schema_id": 3, "record_name": "Movie", "schema_text": json.dumps("string")},
        make_registry_entry(4, "Movie", title="string", endless="Movie"),
    ]
    cast = (
        encode_varint(2)
        + text("a")
        + text("b")
        + encode_varint(-1)
        + encode_varint(2)
        + text("c")
        + encode_varint(0)
    )
    marks = encode_varint(1) + text("k") + bytes(4) + encode_varint(0)
    chain = encode_varint(1) * 3 + encode_varint(0)
    # All but the first three payloads are deliberately invalid.
    expected_by_payload = {
        encode_frame(
            1, cast, marks, encode_varint(1), b"xy", chain, text("full")
        ): "full",
        encode_frame(
            1,
            encode_varint(0),
            encode_varint(0),
            encode_varint(0),
            b"xy",
            encode_varint(0),
            text("bare"),
        ): "bare",
        encode_frame(
            1,
            cast,
            marks,
            encode_varint(1),
            b"xy",
            encode_varint(1) * 1000,
            encode_varint(0),
            text("deep"),
        ): "deep",
        encode_frame(4, text("x")): "wrong_schema",
        encode_frame(
            1, cast, marks, encode_varint(2), b"xy", chain, text("no such genre")
        ): "bad_body",
        encode_frame(1, encode_varint(10**12), text("a")): "bad_body",
        encode_frame(2, text("x")): "wrong_schema",
        encode_frame(3, text("x")): "wrong_schema",
    }
    rows = [
        make_log_record(0, topic="MOVIES", key_bytes=b"k", value_bytes=payload)
        for payload in expected_by_payload
    ]
    data_dir = write_tables(
        tmp_path, {"wire_records": rows, "registry_schemas": registry}
    )
    titles_df = ingest.decode_wire_records(spark, data_dir).select(
        "log_offset", "title"
    )
    reasons_df = ingest.quarantine_wire_records(spark, data_dir).select(
        "log_offset", "reason"
    )
    assert [
        actual for _, actual in sorted(titles_df.union(reasons_df).collect())
    ] == list(expected_by_payload.values())


def test_backfill_reads_decoded_tables(spark, awkward_dir, tmp_path):
    ingest.decode_wire_records(spark, awkward_dir, Settings(output=str(tmp_path)))
    rated_df = backfill.rated_movies_batch(spark, str(tmp_path)).drop("arrival_day")
    valid_records = (row for row in decode_wire_table(awkward_dir) if not row["reason"])
    assert_same_rows(
        rated_df, select_columns(published(valid_records), rated_df.columns)
    )


def test_backfill_reads_and_writes_wire_format(spark, awkward_dir, sliced):
    result_df = backfill.rated_movies_wire_batch(spark, awkward_dir)
    valid_records = (row for row in decode_wire_table(awkward_dir) if not row["reason"])
    assert_same_rows(
        result_df,
        select_columns(with_encoded_bytes(published(valid_records)), result_df.columns),
    )


def test_json_is_validated_strictly(spark, data_dir):
    result_df = ingest.parse_json_records(spark, data_dir)
    assert_same_rows(
        result_df, select_columns(decode_json_table(data_dir), result_df.columns)
    )


def assert_sent_in_order(messages, expected):
    """Assert that each key's messages are sent by a single task, in the order of the expected (key, value) pairs."""
    assert len({(message.key, message.task) for message in messages}) == len(
        {message.key for message in messages}
    )
    actual = [(message.key, message.value) for message in messages]
    assert sorted(actual, key=lambda kv: kv[0]) == sorted(
        expected, key=lambda kv: kv[0]
    )


def test_murmur2_matches_kafka_client_hash(spark):
    known_hashes = {
        b"21": -973932308,
        b"foobar": -790332482,
        b"abc": 479470107,
        b"a-little-bit-long-string": -985981536,
    }
    keys = [*known_hashes, *(bytes(range(240, 240 + size)) for size in range(10))]
    hashes_df = spark.createDataFrame([(key,) for key in keys], "key binary").select(
        "key", murmur2(col("key"))
    )
    actual = {bytes(key): hash_value for key, hash_value in hashes_df.collect()}
    assert actual == {key: formats.murmur2(key) for key in keys}
    assert all(
        actual[key] == hash_value % 2**32 for key, hash_value in known_hashes.items()
    )


def test_frames_are_encoded_partitioned_sequenced_and_written_in_order(
    spark, awkward_dir, sliced, tmp_path, sent
):
    result_df = backfill.publish_rated_frames(
        spark, awkward_dir, Settings(output=str(tmp_path), sink_options=SINK_OPTIONS)
    )
    expected = with_encoded_bytes(published(read_records(awkward_dir)))
    key_counts = Counter()
    for row in expected:
        key_counts[row["movie_key"]] += 1
        row.update(
            key_seq=key_counts[row["movie_key"]],
            out_partition=formats.home_partition(row["movie_key"]),
        )
    assert_same_rows(result_df, select_columns(expected, result_df.columns))
    assert_sent_in_order(
        sent, [(row["key_bytes"], row["value_bytes"]) for row in expected]
    )

    partition_dir = (
        tmp_path / "rated_frames" / f"out_partition={formats.home_partition('hot')}"
    )
    written = [
        row
        for file in sorted(partition_dir.glob("*.parquet"))
        for row in collect_rows(spark.read.parquet(str(file)))
    ]
    written_hot, expected_hot = (
        [row for row in rows if row["key_bytes"] == b"hot"]
        for rows in (written, expected)
    )
    assert select_columns(written_hot, ["key_seq", "headers"]) == select_columns(
        expected_hot, ["key_seq", "headers"]
    )


def test_misrouted_keys(spark, data_dir):
    by_key = defaultdict(list)
    for row in distinct(read_records(data_dir)):
        by_key[row["movie_key"]].append(row)
    expected = []
    for key in by_key.keys() - {None}:
        expected_partition, key_records = formats.home_partition(key), by_key[key]
        movie_partitions, rating_partitions = (
            {row["partition_no"] for row in key_records if row["side"] == side}
            for side in (MOVIE, RATING)
        )
        if misrouted_count := sum(
            row["partition_no"] != expected_partition for row in key_records
        ):
            is_disjoint = bool(
                movie_partitions and rating_partitions
            ) and movie_partitions.isdisjoint(rating_partitions)
            expected.append(
                (
                    key,
                    expected_partition,
                    sorted(movie_partitions),
                    sorted(rating_partitions),
                    misrouted_count,
                    is_disjoint,
                )
            )
    assert sorted(
        map(tuple, health.find_misrouted_keys(spark, data_dir).collect())
    ) == sorted(expected)


def test_producer_quality(spark, data_dir):
    totals = defaultdict(Counter)
    for row in distinct(read_records(data_dir)):
        producer = {
            header["key"]: header["value"] for header in row["headers"] or []
        }.get("producer")
        totals[
            row["side"],
            "unknown" if producer is None else producer.decode(errors="replace"),
        ].update(
            records=1,
            null_keys=row["movie_key"] is None,
            tombstones=row["title"] is None and row["score"] is None,
            late=row["arrived_at"] - row["ts"] > HOUR,
            ahead=row["ts"] > row["arrived_at"],
            prefilled=row["title"] is not None and row["rating"] is not None,
            id_mismatches=row["score"] is not None
            and row["movie_key"] not in (None, row["movie_id"]),
        )
    expected = [
        {"side": side, "producer": producer, **counts}
        for (side, producer), counts in totals.items()
    ]
    assert_same_rows(health.producer_quality(spark, data_dir), expected)
