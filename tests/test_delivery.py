"""Tests for loading input topics and delivering results, using a file-backed log and a fake broker."""

from collections import Counter, defaultdict

import pytest

from reelgate.operators import sequences
from reelgate.plans.backfill import publish_rated_frames, rated_movies_wire_batch
from reelgate.plans.delivery import deliver_output_topic, load_input_topics
from reelgate.schemas import KEY, LOG_ORDER, MOVIE, POSITION
from reelgate.settings import Settings, Topics
from reelgate.sinks.log import LandedLog
from reelgate.storage import Folder
from tests.support.awkward import REGISTRY
from tests.support.brute_force import distinct, position, published
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.formats import (
    encode_frame,
    home_partition,
    encode_movie_frame,
    murmur2,
    text,
    encode_varint,
)
from tests.support.live import inject_failure_after, read_output_table
from tests.support.tables import (
    land_records,
    select_columns,
    read_records,
    read_rows,
    make_key_history,
    write_tables,
)

# Placeholder broker address for tests.
BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092"}


def is_missing_movie_id(record: dict) -> bool:
    return record["score"] is not None and record["movie_id"] is None


def encode_records(records: list[dict]) -> list[dict]:
    key_counts, frames = Counter(), []
    for record in sorted(
        records, key=lambda record: [record[name] for name in LOG_ORDER]
    ):
        topic = "MOVIES" if record["side"] == MOVIE else "RATINGS"
        key = record[KEY]
        value = None
        if record["title"] is not None:
            value = encode_movie_frame(record["title"], record["rating"])
        elif record["score"] is not None:
            value = encode_frame(
                2, text(record["movie_id"]), encode_varint(record["score"])
            )
        key_counts[topic, key] += 1
        routing = (
            (None,) * 3
            if key is None
            else (
                key.encode(),
                murmur2(key.encode()) % 2**31 % 3,
                key_counts[topic, key],
            )
        )
        [metadata] = select_columns(
            [record], ["partition_no", "log_offset", "ts", "headers"]
        )
        metadata |= zip(["key_bytes", "out_partition", "key_seq"], routing, strict=True)
        frames.append({**metadata, "topic": topic, "value_bytes": value})
    return frames


def read_log_rows(spark, log_dir) -> list[dict]:
    return collect_rows(LandedLog(Folder(spark, log_dir)).read().orderBy("log_offset"))


def test_input_topics_are_deduplicated_and_ordered_per_key(
    spark, awkward_dir, tmp_path, sliced
):
    settings = Settings(output=str(tmp_path))
    records = distinct(read_records(awkward_dir))
    expected = encode_records(
        [record for record in records if not is_missing_movie_id(record)]
    )
    assert_same_rows(load_input_topics(spark, awkward_dir, settings), expected)
    assert (
        read_output_table(spark, settings, "rejects").count()
        == sum(map(is_missing_movie_id, records))
        > 0
    )

    by_position = {position(record): record for record in expected}
    next_offsets = Counter()
    key_counts = Counter()
    for row in read_log_rows(spark, tmp_path / "topic_log"):
        source = by_position.pop(
            (row["topic"], row["source_partition"], row["source_offset"])
        )
        assert (row["log_offset"], row["value_bytes"]) == (
            next_offsets[position(row)[:2]],
            source["value_bytes"],
        )
        next_offsets[position(row)[:2]] += 1
        if (key := row["key_bytes"]) is not None:
            key_counts[row["topic"], key] += 1
            assert (row["partition_no"], key_counts[row["topic"], key]) == (
                source["out_partition"],
                source["key_seq"],
            )
    assert not by_position


def test_topics_load_incrementally_and_feed_backfill(spark, tmp_path, sent):
    records = make_key_history("k", ["Ma", "R60", "R70", "Mb"])
    log_dir = str(tmp_path / "log")
    topics = Topics(movies="films", ratings="scores", new_partitions=5)
    load_input_topics(
        spark,
        land_records(tmp_path, records[:2]),
        Settings(topics=topics, topic_log=log_dir),
    )
    load_input_topics(
        spark,
        land_records(tmp_path, records),
        Settings(topics=topics, topic_log=log_dir, sink_options=BROKER_OPTIONS),
    )
    assert [message.value for message in sent[:2]] == [
        encode_movie_frame("a", None),
        encode_movie_frame("b", None),
    ]
    assert [row["partition_no"] for row in read_log_rows(spark, log_dir)] == [
        murmur2(b"k") % 2**31 % 5
    ] * 4

    data_dir = write_tables(tmp_path, {"registry_schemas": REGISTRY})
    result_df = rated_movies_wire_batch(
        spark, data_dir, Settings(inputs={"wire_records": log_dir}, topics=topics)
    )
    assert sorted(row.value_bytes for row in result_df.collect()) == [
        encode_movie_frame("a", 60),
        encode_movie_frame("b", 70),
    ]


def test_results_are_appended_in_order_exactly_once_after_crash(
    spark, awkward_dir, tmp_path
):
    settings = Settings(output=str(tmp_path))
    with inject_failure_after(LandedLog, "append", 1):
        deliver_output_topic(spark, awkward_dir, settings)
    delivered = {
        position(row): row
        for row in collect_rows(deliver_output_topic(spark, awkward_dir, settings))
    }
    expected = published(read_records(awkward_dir))
    existing_rows = read_rows(awkward_dir, "published_records")
    columns = [KEY, "title", "rating", *POSITION, "ts", "headers"]
    assert_same_rows(
        select_columns(delivered.values(), columns), select_columns(expected, columns)
    )

    existing_positions = {
        (row["partition_no"], row["log_offset"]) for row in existing_rows
    }
    by_key = defaultdict(list)
    max_offsets = dict(sorted(existing_positions))
    for row in (delivered[position(record)] for record in expected):
        assert row["out_partition"] == home_partition(row[KEY])
        assert row["out_offset"] > max_offsets.get(row["out_partition"], -1)
        by_key[row[KEY]].append((row["out_offset"], row["is_latest"]))
    for entries in by_key.values():
        assert entries == sorted(entries) and [
            is_latest for _, is_latest in entries
        ] == [False] * (len(entries) - 1) + [True]
    log_positions = [
        position(row) for row in read_log_rows(spark, tmp_path / "topic_log")
    ]
    assert (
        len(log_positions)
        == len(set(log_positions))
        == len(existing_positions) + len(expected)
    )


def test_offset_assignment_for_large_load_is_split_across_tasks(
    spark, tmp_path, sliced, few_partitions, monkeypatch
):
    monkeypatch.setattr(sequences, "_ROWS_PER_TASK", 100, raising=False)
    records = [
        record for i in range(10) for record in make_key_history(f"k{i}", "MR" * 100)
    ]
    load_input_topics(
        spark,
        land_records(tmp_path, records),
        Settings(topic_log=str(tmp_path / "log")),
    )
    rows_per_file = (
        spark.read.parquet(str(tmp_path / "log"))
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert sum(file["count"] for file in rows_per_file) == len(records)
    assert max(file["count"] for file in rows_per_file) < len(records) / 3
