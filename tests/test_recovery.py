"""Tests that crashes, reruns and state recovery cause no data loss or duplicates."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from reelgate.operators.pairing import RATED_COLUMNS
from reelgate.plans import (
    backfill,
    backfill_sql,
    consumers,
    monitoring,
    monitoring_sql,
    recovery,
)
from reelgate.schemas import POSITION, WAITING_SCHEMA
from reelgate.settings import Settings
from reelgate.sinks.keyed import KeyedTable
from reelgate.sinks.tables import BatchLog
from tests.support.brute_force import distinct, published, simulate_pairing
from tests.support.compare import assert_same_rows, collect_rows, query_duckdb
from tests.support.live import (
    inject_failure_after,
    simulate_executor_loss,
    read_output_table,
)
from tests.support.tables import (
    HOUR,
    land_records,
    movie,
    select_columns,
    rating,
    read_records,
    make_key_history,
    write_tables,
)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(output=str(tmp_path / "out"))


def assert_rejects_quarantined(spark, settings, data_dir):
    rejected = (
        record
        for record in simulate_pairing(read_records(data_dir))[0]
        if record["effect"] == "rejected"
    )
    assert_same_rows(
        read_output_table(spark, settings, "rejects").select(*POSITION),
        select_columns(rejected, POSITION),
    )


@pytest.mark.parametrize("job", [backfill.rated_movies_batch])
def test_jobs_recover_from_executor_loss_after_each_write(
    spark, awkward_dir, settings, sliced, monkeypatch, job
):
    original_save = DataFrameWriter.save

    def save_with_executor_loss(writer, path):
        original_save(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "save", save_with_executor_loss)
    result_df = job(spark, awkward_dir, settings)
    assert_same_rows(
        result_df.select(*RATED_COLUMNS),
        select_columns(published(read_records(awkward_dir)), RATED_COLUMNS),
    )
    assert_rejects_quarantined(spark, settings, awkward_dir)


def test_replayed_micro_batch_is_counted_once(spark, awkward_dir, settings):
    with inject_failure_after(KeyedTable, "merge", calls=1):
        monitoring.job_counters_stream(spark, awkward_dir, settings)
    counters_df = monitoring.job_counters_stream(spark, awkward_dir, settings)
    assert_same_rows(
        counters_df, query_duckdb(awkward_dir, monitoring_sql.DAILY_COUNTS_SQL)
    )

    with pytest.raises(ValueError, match="another checkpoint"):
        monitoring.job_counters_stream(
            spark, awkward_dir, replace(settings, checkpoint=f"{settings.output}/other")
        )


def test_incremental_load_is_idempotent_after_failure_or_success(
    spark, awkward_dir, settings
):
    with inject_failure_after(BatchLog, "append", calls=2):
        backfill.rated_movies_incremental(spark, awkward_dir, settings)
    for _ in range(2):
        result_df = backfill.rated_movies_incremental(spark, awkward_dir, settings)
        assert_same_rows(
            result_df, query_duckdb(awkward_dir, backfill_sql.PUBLISHED_BY_LOAD_SQL)
        )
    assert_same_rows(
        read_output_table(spark, settings, "waiting"),
        select_columns(simulate_pairing(read_records(awkward_dir))[1], WAITING_SCHEMA),
    )


def test_backfill_overwrites_previous_output(spark, awkward_dir, settings, tmp_path):
    backfill.rated_movies_batch(
        spark,
        land_records(tmp_path, make_key_history("k", ["Ma", "R60"], gap=2000 * HOUR)),
        settings,
    )
    result_df = backfill.rated_movies_batch(
        spark, awkward_dir, Settings(output=settings.output, threshold=79)
    )
    assert_same_rows(
        result_df.select(*RATED_COLUMNS),
        select_columns(
            published(read_records(awkward_dir), threshold=79), RATED_COLUMNS
        ),
    )
    assert_rejects_quarantined(spark, settings, awkward_dir)


def test_changelog_rebuilds_saved_state(spark, awkward_dir, settings, tmp_path):
    tied_records = [
        movie("tied", "used up", 0, log_offset=10**15),
        rating("tied", 10, 0),
    ]
    records = [*read_records(awkward_dir), *tied_records, movie("left", "waits", 0)]
    data_dir = land_records(tmp_path / "old", records)
    recovery.state_changelog_stream(spark, data_dir, settings)
    saved_state_df = recovery.export_state(spark, data_dir, settings)
    assert_same_rows(
        saved_state_df, select_columns(simulate_pairing(records)[1], WAITING_SCHEMA)
    )

    reader_settings = Settings(
        inputs={"store_changelog": f"{settings.output}/changelog"},
        output=str(tmp_path / "reader"),
    )
    recovery.compact_changelog(spark, data_dir, reader_settings)
    assert_same_rows(
        read_output_table(spark, reader_settings, "waiting").select(*WAITING_SCHEMA),
        saved_state_df,
    )
    new_data_dir = land_records(
        tmp_path / "new", [rating("tied", 90, 5), rating("left", 90, 5)]
    )
    assert [
        row.title
        for row in recovery.rated_movies_state_recovery(
            spark, new_data_dir, reader_settings
        ).collect()
    ] == ["waits"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (backfill.rated_movies_incremental, "rated_movies"),
        (consumers.rated_catalog_upsert, "catalog"),
        (consumers.reconcile_late_records, "rated_pairs"),
    ],
)
def test_rerun_ingests_new_records_and_is_otherwise_a_noop(
    spark, settings, tmp_path, job, table
):
    initial_records = [
        *make_key_history("a", ["MA", "R60"]),
        movie("b", "B", 5),
        rating("c", 80, 5),
    ]
    data_dir = write_tables(tmp_path, {"published_records": []})
    job(spark, land_records(tmp_path, initial_records), settings)
    late_record = movie("c", "C", 2, log_offset=-1)
    job(
        spark,
        land_records(
            tmp_path, [*initial_records, rating("b", 70, 900 * HOUR), late_record]
        ),
        settings,
    )
    actual_rows = (
        read_output_table(spark, settings, table).select("title", "rating").collect()
    )
    assert sorted(map(tuple, actual_rows)) == [("A", 60), ("B", 70), ("C", 80)]

    files_before = set((tmp_path / "out" / table).rglob("*"))
    job(spark, data_dir, settings)
    assert set((tmp_path / "out" / table).rglob("*")) == files_before


def test_catalog_upsert_is_idempotent(spark, awkward_dir, settings):
    first_run_rows = collect_rows(
        consumers.rated_catalog_upsert(spark, awkward_dir, settings)
    )
    assert_same_rows(
        consumers.rated_catalog_upsert(spark, awkward_dir, settings), first_run_rows
    )


def test_reconciliation_corrects_provisional_table_to_final_result(
    spark, awkward_dir, settings
):
    columns = ["movie_key", "title", "rating"]
    expected = select_columns(published(read_records(awkward_dir), clock="ts"), columns)
    for _ in range(2):
        assert not consumers.reconcile_late_records(
            spark, awkward_dir, settings
        ).isEmpty()
        assert_same_rows(
            read_output_table(spark, settings, "rated_pairs").select(*columns), expected
        )


def test_metrics_cover_every_micro_batch(spark, awkward_dir):
    metrics_df = monitoring.runtime_metrics(spark, awkward_dir)
    records = read_records(awkward_dir)
    totals = metrics_df.agg(F.sum("input_rows"), F.sum("published")).first()
    assert tuple(totals) == (len(records), len(published(records)))
    assert metrics_df.sort(desc("batch_id")).first().waiting_records == len(
        simulate_pairing(records)[1]
    )
    metric_names = (
        "rows_per_second",
        "latency_ms",
        "offset_commit_ms",
        "state_entries",
        "state_memory_bytes",
    )
    assert all(row[name] > 0 for row in metrics_df.collect() for name in metric_names)


@pytest.mark.parametrize(
    "job", [backfill.rated_movies_batch, backfill.rated_movies_event_time]
)
def test_strict_mode_raises_on_fatal_tombstone_and_reports_key(spark, tmp_path, job):
    data_dir = land_records(
        tmp_path,
        [
            *make_key_history("fine", ["Ma", "m", "r"]),
            *make_key_history("doomed", ["Ma", "r"]),
        ],
    )
    with pytest.raises(Exception, match="rating tombstone of key 'doomed'"):
        job(spark, data_dir, Settings(strict=True))
