"""Tests for long-running streaming jobs that read from landing folders."""

from dataclasses import replace

import pytest

from reelgate.functions.clock import to_epoch_micros
from reelgate.plans import consumers, ingest, monitoring, recovery
from reelgate.storage import Folder
from reelgate.streaming.clock import ArrivalClock
from tests.support.formats import text
from tests.support.live import (
    live_settings,
    read_output_table,
    run_until_idle,
    running_job,
)
from tests.support.tables import (
    HOUR,
    MICROSECOND,
    START,
    make_log_record,
    land_records,
    movie,
    rating,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def read_output_columns(spark, settings, table, *columns):
    rows = read_output_table(spark, settings, table).select(*columns).collect()
    return sorted(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def published(spark, settings):
    return read_output_columns(
        spark, settings, "rated_movies", "movie_key", "title", "rating"
    )


def test_alert_fires_once_when_both_inputs_or_heartbeat_pass_deadline(spark, tmp_path):
    settings = live_settings(tmp_path)
    day = 24 * HOUR
    records = [
        movie("first", "A", 0),
        rating("second", 1, MICROSECOND),
        movie(None, "clock", 5 * day),
    ]
    data_dir = land_records(tmp_path, [*records, rating(None, 1, day + MICROSECOND)])
    with running_job(
        spark, monitoring.overdue_alerts_stream, data_dir, settings
    ) as process_all_available:
        process_all_available()
        assert read_output_columns(spark, settings, "alerts", "movie_key") == ["first"]
        ArrivalClock(Folder(spark, settings.output) / "checkpoint/heartbeats").beat(
            to_epoch_micros(START + 2 * day)
        )
        process_all_available()
    assert read_output_columns(spark, settings, "alerts", "movie_key") == [
        "first",
        "second",
    ]


def test_saved_offsets_override_consumer_group_offsets_without_checkpoint(
    spark, tmp_path
):
    settings = live_settings(tmp_path)
    skipped, *first_batch = [
        movie("old", "A", 0),
        movie("k", "B", 1),
        rating("old", 60, 2),
        rating("k", 61, 3),
    ]
    first_batch += [movie("waits", "W", 3)]
    commit = {
        "commit_id": 1,
        "group_name": "rating-gate",
        "topic": "MOVIES",
        "partition_no": 0,
    }
    write_tables(
        tmp_path,
        {"committed_offsets": [commit | {"next_offset": skipped["log_offset"] + 1}]},
    )
    run_until_idle(
        spark,
        recovery.rated_movies_from_offsets,
        land_records(tmp_path, [skipped, *first_batch]),
        settings,
    )

    new_checkpoint_settings = replace(
        settings, checkpoint=str(tmp_path / "new-checkpoint")
    )
    data_dir = land_records(
        tmp_path, [movie("k", "C", 4), rating("k", 62, 5), rating("waits", 90, 5)]
    )
    run_until_idle(
        spark, recovery.rated_movies_from_offsets, data_dir, new_checkpoint_settings
    )
    assert published(spark, settings) == [
        ("k", "B", 61),
        ("k", "C", 62),
        ("waits", "W", 90),
    ]


def test_archive_deduplicates_records_across_restart(spark, tmp_path):
    settings = live_settings(tmp_path)
    first_batch = [movie("k", "A", 900 * HOUR), rating(None, None, 0)]
    second_batch = [movie("k", "A", 0)]
    for records in (first_batch, first_batch + second_batch + second_batch):
        run_until_idle(
            spark,
            ingest.archive_inputs_stream,
            land_records(tmp_path, records),
            settings,
        )
    assert read_output_columns(spark, settings, "archive", "log_offset") == [
        row["log_offset"] for row in first_batch + second_batch
    ]
    assert (tmp_path / "out/archive/arrival_day=2024-03-01").is_dir()


def test_published_results_are_deduplicated_across_restart(spark, tmp_path):
    settings = live_settings(tmp_path)
    duplicates = [
        make_log_record(days * 24 * HOUR, movie_key="k", title="A", rating=60, ts=START)
        for days in (0, 1, 400)
    ]
    distinct_record = duplicates[2] | {"title": "a"}
    for rows in (duplicates[1::-1], [*duplicates, distinct_record]):
        data_dir = write_tables(tmp_path, {"published_records": rows})
        run_until_idle(spark, consumers.dedupe_published_stream, data_dir, settings)
    results = read_output_columns(spark, settings, "results", "title", "log_offset")
    assert results == [
        ("A", duplicates[0]["log_offset"]),
        ("a", distinct_record["log_offset"]),
    ]
