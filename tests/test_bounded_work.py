"""Tests that the data a worker holds or a task reads at once stays bounded as the input grows."""

import pyarrow as pa
import pytest

from reelgate.plans import monitoring, monitoring_sql, recovery, recovery_sql
from reelgate.streaming import bundles, feeds, job
from reelgate.streaming.bundles import Bundler
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.formats import text
from tests.support.tables import HOUR, land_records, movie, rating

KEYS, GROUP_ROWS = 1400, 40


@pytest.fixture
def small_workers(monkeypatch):
    """Reduce the group size and fail any job that passes a worker over four times that many records at once."""
    original_send = Bundler.send
    original_play = Bundler.play
    max_rows = 4 * GROUP_ROWS

    def checked_send(bundler, group, rows):
        if len(rows) > max_rows:
            raise MemoryError(f"{len(rows)} records bundled at once")
        return original_send(bundler, group, rows)

    def checked_play(bundler, pending, incoming):
        if (row_count := sum(map(len, incoming))) > max_rows:
            raise MemoryError(f"{row_count} records paired at once")
        return original_play(bundler, pending, incoming)

    monkeypatch.setattr(feeds, "_ROWS_PER_GROUP", GROUP_ROWS, raising=False)
    monkeypatch.setattr(Bundler, "send", checked_send)
    monkeypatch.setattr(Bundler, "play", checked_play)


def make_records_for_many_keys(gap=HOUR / 2) -> list[dict]:
    """Build one movie and one rating per key. By default they span a month and often arrive weeks apart."""
    movies = [movie(f"k{i}", f"title {i}", i * gap) for i in range(KEYS)]
    return [*movies, *(rating(f"k{i}", i % 100, (KEYS - i) * gap) for i in range(KEYS))]


def test_job_counters_use_bounded_groups(spark, tmp_path, small_workers):
    data_dir = land_records(
        tmp_path,
        [
            *make_records_for_many_keys(),
            *(movie(None, "no key", hour * HOUR) for hour in range(700)),
        ],
    )
    assert_same_rows(
        monitoring.job_counters_stream(spark, data_dir),
        query_duckdb(data_dir, monitoring_sql.DAILY_COUNTS_SQL),
    )


def test_bundles_are_deserialized_lazily(monkeypatch):
    table = pa.table({"number": [1, 2]})
    unpacked = []
    original_unpack = bundles.unpack
    monkeypatch.setattr(
        bundles,
        "unpack",
        lambda bundle: unpacked.append(bundle) or original_unpack(bundle),
    )
    batches = bundles.unbundle(
        [pa.record_batch({"bundle": [bundles.serialize_bundle(table)] * 3})],
        table.schema,
    )
    assert [len(unpacked) for batch in batches if len(batch)] == [1, 2, 3]


def test_groups_stay_bounded_across_restarts(spark, tmp_path, small_workers):
    data_dir = land_records(tmp_path, make_records_for_many_keys())
    assert_same_rows(
        recovery.rated_movies_restart(spark, data_dir),
        query_duckdb(data_dir, recovery_sql.PUBLISHED_BY_RUN_SQL),
    )


def test_cutover_restores_large_state_in_bounded_groups(
    spark, tmp_path, small_workers, monkeypatch
):
    monkeypatch.setattr(job, "_RESTORED_PER_GROUP", GROUP_ROWS, raising=False)
    history = [movie(f"k{i}", f"title {i}", i) for i in range(KEYS)]
    data_dir = land_records(
        tmp_path,
        [*history, *(rating(f"k{i}", 90, 600 * HOUR) for i in range(0, KEYS, 50))],
    )
    result_df = recovery.rated_movies_cutover(spark, data_dir)
    assert_same_rows(
        result_df, query_duckdb(data_dir, recovery_sql.PUBLISHED_BY_PHASE_SQL)
    )
