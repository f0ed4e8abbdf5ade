"""Tests for batch pairing against worked examples and a row-by-row reference implementation."""

from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from reelgate.job import Job
from reelgate.operators.pairing import pair, pairs, rated_movies
from reelgate.schemas import KEY
from reelgate.settings import DEFAULTS
from tests.support.awkward import HOT_KEYS
from tests.support.brute_force import simulate_pairing
from tests.support.compare import collect_rows
from tests.support.tables import (
    MICROSECOND,
    land_records,
    movie,
    rating,
    make_key_history,
)

EXAMPLES = {
    "Ma R100": [("a", 100)],
    "R65 Mb": [("b", 65)],
    "Ma Mb R70": [("b", 70)],
    "Ma R10 R80 Mc": [("a", 10), ("c", 80)],
    "Ma R10 R80 R90 Mc": [("a", 10), ("c", 90)],
    "Ma m R60 Md": [("d", 60)],
    "R5 r Ma R60": [("a", 60)],
    "Ma r R60": [("a", 60)],
    "Ma Mb": [],
}


def make_records_df(spark, data_dir, rows):
    return Job(spark, land_records(data_dir, rows), DEFAULTS).records


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_reference_pairing(outcomes_df, rows, **options):
    def summarize(outcomes):
        return sorted(
            (row["log_offset"], row["effect"], row["met"] and row["met"]["log_offset"])
            for row in outcomes
        )

    expected, expected_pending = simulate_pairing(rows, **options)
    actual = collect_rows(outcomes_df.filter(isnotnull(KEY)))
    assert summarize(actual) == summarize(expected)
    pending_offsets = sorted(
        row["waiting"]["log_offset"] for row in actual if row["waiting"]
    )
    assert pending_offsets == sorted(row["log_offset"] for row in expected_pending)


def test_worked_examples(spark, tmp_path):
    records_df = make_records_df(
        spark,
        tmp_path,
        (row for steps in EXAMPLES for row in make_key_history(steps, steps.split())),
    )
    actual = {steps: [] for steps in EXAMPLES}
    for row in pairs(pair(records_df).rows).orderBy("arrived_at").collect():
        actual[row.movie_key].append((row.title, row.score))
    assert actual == EXAMPLES


def test_threshold_is_exclusive_and_applied_after_pairing(spark, tmp_path):
    rows = [
        *make_key_history("at", ["Ma", "R50"]),
        *make_key_history("above", ["Ma", "R51"]),
        *make_key_history("used up", ["Ma", "R10", "R90"]),
    ]
    rows += [
        movie("prefilled", "a", 0, rating=99),
        rating("prefilled", 10, 1),
        *make_key_history(None, ["Ma", "R99"]),
    ]
    rated_df = rated_movies(pair(make_records_df(spark, tmp_path, rows)).rows, 50)
    assert [(row.movie_key, row.rating) for row in rated_df.collect()] == [
        ("above", 51)
    ]


@pytest.mark.parametrize(
    "limit", [None, timedelta(seconds=2), timedelta(seconds=2) - MICROSECOND]
)
def test_all_short_sequences_match_reference(spark, tmp_path, limit):
    sequences = (
        "".join(steps)
        for length in range(1, 7)
        for steps in product("MRmr", repeat=length)
    )
    rows = [row for steps in sequences for row in make_key_history(steps, steps)]
    outcomes = pair(
        make_records_df(spark, tmp_path, rows + rows[::7]),
        ["log_offset"],
        wait_limit=limit,
    )
    assert_matches_reference_pairing(outcomes.rows, rows, limit=limit)


@pytest.mark.parametrize("kind", HOT_KEYS)
def test_hot_key_is_split_and_matches_reference(spark, tmp_path, sliced, kind):
    rows = [
        *HOT_KEYS[kind],
        *make_key_history("cold", "MRRmM"),
        *make_key_history("zero", "RM"),
    ]
    outcomes = pair(
        make_records_df(spark, tmp_path, rows), ["log_offset"], null_keys=True
    )
    assert_matches_reference_pairing(outcomes.rows, rows)
    assert outcomes.slicing.flooded == (kind == "copies of one record")
    assert (
        outcomes.rows.groupBy(KEY, "_slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 8
    )


def test_plan_has_one_shuffle_filter_pushdown_column_pruning_and_no_python(
    spark, tmp_path
):
    plan = get_physical_plan(
        rated_movies(
            pair(make_records_df(spark, tmp_path, make_key_history("k", "MR"))).rows, 50
        )
    )
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert plan.count("PushedFilters: [IsNotNull(movie_key)]") == 2
    assert not any(term in plan for term in ("Python", "Arrow", "headers", "movie_id"))


def test_typical_hot_key_adds_no_shuffle_or_join(spark, tmp_path, sliced):
    outcomes = pair(
        make_records_df(spark, tmp_path, make_key_history("hot", "MRRMMrRm" * 100))
    )
    plan = get_physical_plan(rated_movies(outcomes.rows, 50))
    assert outcomes.slicing.cuts > 1
    assert plan.count("Exchange") == 1 and "Join" not in plan
