"""Tests that approximations, samples and model predictions stay within their error bounds."""

import math
from collections import Counter
from datetime import timedelta
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from reelgate.job import Job
from reelgate.operators.frequent import SUMMARY_SCHEMA, update_summary
from reelgate.plans import capacity, capacity_sql, chance, ingest, monitoring
from reelgate.settings import DEFAULTS, Settings
from tests.support.brute_force import distinct, position, simulate_pairing
from tests.support.compare import assert_same_rows, collect_rows, query_duckdb
from tests.support.live import read_output_table
from tests.support.tables import START, read_records

DAY = timedelta(days=1)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        (day, side): waits
        for day, side, waits in map(
            dict.values, query_duckdb(data_dir, capacity_sql.SORTED_WAIT_TIMES_SQL)
        )
    }
    estimates = capacity.approx_wait_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        waits = exact[row.arrival_day, row.completed_by]
        assert row.pairs == len(waits)
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 0.5) / 100 * len(waits)))
            max_rank = min(len(waits), math.ceil((percentile + 0.5) / 100 * len(waits)))
            assert waits[min_rank - 1] <= row[f"p{percentile}"] <= waits[max_rank - 1]


def test_active_key_estimates_are_within_five_percent(spark, awkward_dir, data_root):
    for data_dir in (awkward_dir, str(data_root / "sf0.1")):
        exact = {
            row.pop("arrival_day"): row
            for row in query_duckdb(data_dir, capacity_sql.EXACT_ACTIVE_KEYS_SQL)
        }
        estimates = {
            row.pop("arrival_day"): row
            for row in collect_rows(capacity.approx_active_keys(spark, data_dir))
        }
        assert estimates == {
            day: pytest.approx(counts, rel=0.05) for day, counts in exact.items()
        }


def test_detects_hot_keys_when_keys_outnumber_counters(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    counts = Counter(
        record["movie_key"]
        for record in read_records(data_dir)
        if record["movie_key"] is not None
    )
    total = counts.total()
    reported = {
        row.movie_key: row
        for row in monitoring.approx_hot_keys_stream(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for key, row in reported.items():
        assert (
            counts[key] >= 0.004 * total
            and abs(row.est_rows - counts[key]) <= 0.001 * total
        )
        assert row.total_rows == total


def test_summary_error_bound_holds_for_key_never_most_frequent_in_a_batch(spark):
    rng, num_counters, counts, summary = Random(5), 4, Counter(), {}
    for batch_id in range(6):
        batch = (
            ["steady"] * 9
            + [f"burst{batch_id}"] * 12
            + [f"rare{rng.randrange(50)}" for _ in range(10)]
        )
        counts.update(batch)
        keys_df = spark.createDataFrame([(key,) for key in batch], "key string")
        summary = dict(
            update_summary(
                spark.createDataFrame(summary.items(), SUMMARY_SCHEMA),
                keys_df,
                num_counters,
            ).collect()
        )
        assert summary[None] == counts.total() and len(summary) <= num_counters + 1
        assert all(
            0 <= count - summary.get(key, 0) <= counts.total() / (num_counters + 1)
            for key, count in counts.items()
        )


def test_sample_keeps_all_records_for_ten_percent_of_keys(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    sample_df = ingest.sample_by_key(spark, data_dir, Settings(output=str(tmp_path)))
    records = distinct(read_records(data_dir))
    sampled_keys = {row.movie_key for row in sample_df.collect()}
    all_keys = {record["movie_key"] for record in records} - {None}
    assert sampled_keys <= all_keys and abs(
        len(sampled_keys) - len(all_keys) / 10
    ) <= 1 + 1.5 * math.sqrt(len(all_keys))
    written_df = Job(spark, str(tmp_path), DEFAULTS).records.drop("is_tombstone")
    assert_same_rows(
        written_df,
        (record for record in records if record["movie_key"] in sampled_keys),
    )
    assert_same_rows(ingest.sample_by_key(spark, str(tmp_path)), sample_df)


def test_model_beats_mean_baseline_on_holdout(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    settings = Settings(output=str(tmp_path))
    predictions = {
        position(row): row["chance"]
        for row in collect_rows(
            chance.predict_pairing_probability(spark, data_dir, settings)
        )
    }

    outcomes, _ = simulate_pairing(read_records(data_dir))
    matches = (row for row in outcomes if row["effect"] == "completes")
    positives = {
        position(row["met"])
        for row in matches
        if row["arrived_at"] - row["met"]["arrived_at"] <= DAY
    }
    arrival_times = {
        position(row): row["arrived_at"]
        for row in outcomes
        if row["effect"] in ("waits", "replaces")
    }
    assert predictions.keys() == {
        pos
        for pos, arrived_at in arrival_times.items()
        if arrived_at >= chance.TRAIN_BEFORE + DAY
    }
    assert all(0 <= probability <= 1 for probability in predictions.values())

    training = [
        pos
        for pos, arrived_at in arrival_times.items()
        if arrived_at < chance.TRAIN_BEFORE
    ]
    base_rates = {
        side: fmean(pos in positives for pos in training if pos[0] == side)
        for side in ("movie", "rating")
    }
    holdout = [pos for pos in predictions if arrival_times[pos] < START + 29 * DAY]
    model_error = fmean((predictions[pos] - (pos in positives)) ** 2 for pos in holdout)
    baseline_error = fmean(
        (base_rates[pos[0]] - (pos in positives)) ** 2 for pos in holdout
    )
    assert model_error <= 0.95 * baseline_error
    report = read_output_table(spark, settings, "model_error").first()
    assert (report.model_error, report.baseline_error) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_model_features_do_not_leak_future_data(spark, awkward_dir):
    records_df = Job(spark, awkward_dir, DEFAULTS).records
    before_cutoff = col("arrived_at") < START + 15 * DAY
    full_history_df, point_in_time_df = (
        chance.build_labeled_examples(df, DAY, DEFAULTS)
        for df in (records_df, records_df.filter(before_cutoff))
    )
    assert_same_rows(
        full_history_df.filter(before_cutoff).drop("label"),
        point_in_time_df.drop("label"),
    )
